"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The terms are word beginnings and short words whose presence goes with the
label.  Examples lie in an inverted index cut into blocks; each term keeps its
largest weight per block, so most blocks are ruled out by a bound and the
nearest examples are still exact.  Their votes, weighted by distance, are
calibrated on the examples themselves and returned with the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow_text import mixed, slices
from topiclens.llm.language_id import SortedHashes, grams_of, held_out, last
from topiclens.llm.tables import broadcast_if_few
from topiclens.session import checkpoint_root

#: Letters of the shortest and longest word beginnings used as terms.
SHORTEST, LONGEST = 3, 7
#: Weight of each term that the vocabulary doesn't hold; theirs add up to one weight per text, so that one
#: telling word in a long text counts for less than in a short one.
OTHER_TERMS = 0.03
_STEP = np.uint64(0x9E3779B97F4A7C15)


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(terms, text)``: hashes of all word beginnings and of whole words up to ``LONGEST`` letters."""
    grams, text = grams_of(column)
    letters = last(grams, 1)
    begins = (letters > 0) & (last(grams >> np.uint64(16), 1) == 0)
    at = np.flatnonzero(begins)
    letters, owner = np.append(letters, 0).astype(np.uint64), np.append(text, -1)
    hashes = np.zeros(len(at), np.uint64)
    terms, texts = [], []
    for k in range(LONGEST + 1):
        place = np.minimum(at + k, len(letters) - 1)
        inside = (letters[place] > 0) & (owner[place] == text[at])
        whole = mixed(hashes[~inside] + np.uint64(1))
        terms.append(whole)
        texts.append(text[at[~inside]])
        hashes = mixed(hashes[inside] * _STEP + letters[place[inside]])
        at = at[inside]
        if SHORTEST <= k + 1 <= LONGEST:
            terms.append(hashes)
            texts.append(text[at])
    return np.concatenate(terms), np.concatenate(texts)


def label_terms(labelled: DataFrame, most: int = 512, least_docs: int = 5) -> pd.DataFrame:
    """``(term, toxic, other)``: the ``most`` terms that go with the label most clearly, by chi-squared, with their texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, text = terms_of(part.column("text"))
                label = part.column("toxic").to_numpy(zero_copy_only=False)
                pairs = np.unique(np.stack([terms, text.astype(np.uint64)], axis=1).view("u8,u8").ravel())
                found, where = np.unique(pairs["f0"], return_inverse=True)
                toxic = np.bincount(where, label[pairs["f1"].astype(int)], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array(found.view(np.int64)), "toxic": pa.array(toxic),
                    "other": pa.array(np.bincount(where, minlength=len(found)) - toxic)})

    totals = labelled.agg(F.sum("toxic").alias("p"), F.count(F.lit(1)).alias("n")).first()
    p, n = float(totals["p"] or 0), float(totals["n"])
    if not 0 < p < n:
        return pd.DataFrame({"term": [], "toxic": [], "other": []})
    counts = (labelled.select("text", "toxic").mapInArrow(count, "term long, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    df = F.col("toxic") + F.col("other")
    lead = F.col("toxic") * n - df * p
    chi2 = lead * lead / (df * (n - df + 1) * p * (n - p))
    return (counts.where((df >= least_docs) & (lead > 0)).orderBy(F.desc(chi2), "term").limit(most)
            .select("term", "toxic", "other").toPandas())


@dataclass
class Vocabulary:
    """The terms in use, with their inverse document frequencies."""

    index: SortedHashes
    idf: np.ndarray

    @classmethod
    def of(cls, terms: pd.DataFrame, n_docs: int) -> Vocabulary:
        keys = terms["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        idf = np.log((1 + n_docs) / (1 + (terms["toxic"] + terms["other"]).to_numpy(float)))
        return cls(SortedHashes.of(keys[order]), idf[order])

    def vectors(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(terms, weights)`` of each text: TF-IDF brought to length 1, the last for all terms not in use.

        A text without any term in use has an empty vector.
        """
        terms, text = terms_of(column)
        text = text.astype(np.int64)
        place = self.index.find(terms)
        size = len(self.idf) + 1
        pairs, n = np.unique(text[place >= 0] * size + place[place >= 0], return_counts=True)
        used = np.bincount(text[place >= 0], minlength=len(column))
        others = np.bincount(text, minlength=len(column)) - used
        weights = np.concatenate([n * self.idf[pairs % size], OTHER_TERMS * others[used > 0]])
        pairs = np.concatenate([pairs, np.flatnonzero(used) * size + size - 1])
        order = np.argsort(pairs, kind="stable")
        pairs, weights = pairs[order], weights[order]
        bounds = np.searchsorted(pairs, np.arange(len(column) + 1) * size)
        return [(pairs[a:b] % size, weights[a:b] / np.linalg.norm(weights[a:b]) if b > a else weights[a:b])
                for a, b in zip(bounds[:-1], bounds[1:])]


class Examples:
    """Labelled vectors in an inverted index with the largest weight of each term in each block."""

    def __init__(self, ids: list, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], size: int,
                 block: int = 64):
        strongest = np.array([t[w[:-1].argmax()] for t, w in vectors], int)
        order = np.lexsort(([w[-1] for _, w in vectors], strongest))
        self.ids, self.toxic, self.block = [ids[i] for i in order], toxic[order], block
        self.weights = np.zeros((size, -(-len(order) // block) * block), np.float64)
        for column, i in enumerate(order):
            self.weights[vectors[i][0], column] = vectors[i][1]
        self.most = self.weights.reshape(size, -1, block).max(axis=2)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term."""
        bounds = weights @ self.most[terms]
        order = np.argsort(-bounds)
        places, cosines = np.zeros(0, int), np.zeros(0)
        for i in range(0, len(order), 4):
            blocks = order[i:i + 4]
            if len(cosines) >= k and cosines[k - 1] >= bounds[blocks[0]] or bounds[blocks[0]] <= 0:
                break
            here = (blocks[:, None] * self.block + np.arange(self.block)).ravel()
            places = np.concatenate([places, here])
            cosines = np.concatenate([cosines, weights @ self.weights[terms[:, None], here]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places[cosines > 0], cosines[cosines > 0]


@dataclass
class ToxicityModel:
    """Examples, the terms they are compared by, and what their votes are worth."""

    vocabulary: Vocabulary
    examples: Examples
    k: int
    without_terms: float
    steps: np.ndarray

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic neighbours, each weighing the inverse of its distance."""
        near = 1 / (1.05 - np.minimum(cosines, 1))
        return float(near @ self.examples.toxic[places] / near.sum())

    def score(self, vector: tuple[np.ndarray, np.ndarray]) -> tuple[float, list[dict]]:
        if not len(vector[0]):
            return self.without_terms, []
        places, cosines = self.examples.nearest(*vector, self.k)
        if not len(places):
            return self.without_terms, []
        evidence = [{"doc_id": self.examples.ids[p], "toxic": int(self.examples.toxic[p]), "cosine": float(c)}
                    for p, c in zip(places[:3], cosines)]
        at = self.vote(places, cosines) * (len(self.steps) - 1)
        return float(np.interp(at, np.arange(len(self.steps)), self.steps)), evidence


def fit(labelled: DataFrame, k: int = 15, most_terms: int = 512, most_examples: int = 8000) -> ToxicityModel | None:
    """Learn from ``labelled(doc_id, text, toxic)``; None unless both labels occur.

    All rows count for the choice of terms.  Of each label about
    ``most_examples`` rows, chosen by a hash of their ids, serve as examples.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    terms = label_terms(labelled, most_terms)
    if not len(terms):
        return None
    vocabulary = Vocabulary.of(terms, sum(sizes.values()))
    shared = labelled.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                vectors = shared.value.vectors(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"), pa.array([t for t, _ in vectors], pa.list_(pa.int64())),
                     pa.array([w for _, w in vectors], pa.list_(pa.float64()))], names=["doc_id", "toxic", "t", "w"])

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    share = F.when(F.col("toxic") == 1, most_examples / sizes[1]).otherwise(most_examples / sizes[0])
    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = (labelled.where(chance < share)
            .mapInArrow(read, f"doc_id {kind}, toxic int, t array<long>, w array<double>").toPandas())
    toxic = rows["toxic"].to_numpy(float)
    stands_for = np.where(toxic == 1, max(1, sizes[1] / most_examples), max(1, sizes[0] / most_examples))
    blank = rows["t"].map(len).to_numpy() == 0
    without = (stands_for[blank] @ toxic[blank] + 0.1) / (stands_for[blank].sum() + 1)
    vectors = [(np.asarray(t, int), np.asarray(w)) for t, w in zip(rows["t"][~blank], rows["w"][~blank])]
    if not vectors:
        return None
    examples = Examples(rows["doc_id"][~blank].tolist(), toxic[~blank], vectors, len(vocabulary.idf) + 1)
    model = ToxicityModel(vocabulary, examples, k, float(without), np.linspace(0, 1, 11))
    place_of = {doc: p for p, doc in enumerate(examples.ids)}
    hits, total = np.full(11, 0.0), np.full(11, 0.0)
    for i in range(0, len(vectors), max(1, len(vectors) // 3000)):
        places, cosines = examples.nearest(*vectors[i], k + 1)
        other = places != place_of[rows["doc_id"][~blank].iloc[i]]
        if other.any():
            step = round(model.vote(places[other], cosines[other]) * 10)
            hits[step] += stands_for[~blank][i] * toxic[~blank][i]
            total[step] += stands_for[~blank][i]
    model.steps = np.maximum.accumulate((hits + model.steps) / (total + 1))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(doc_id, score, evidence)``: the probability that a text is toxic, and its three nearest examples.

    Judges by ``text`` alone.  Texts that share no term with an example, null
    and empty ones among them, get the rate of such texts; without a model every score is 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    evidence = f"array<struct<doc_id: {kind}, toxic: int, cosine: double>>"
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(evidence).alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.schema.field("doc_id").type
            pairs = pa.list_(pa.struct([("doc_id", ids), ("toxic", pa.int32()), ("cosine", pa.float64())]))
            for part in slices(batch):
                found = [shared.value.score(v) for v in shared.value.vocabulary.vectors(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                     pa.array([e for _, e in found], pairs)], names=["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, score double, evidence {evidence}")


def predicted_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted, evidence)``, learned from the labelled rows not held out."""
    checkpoint_root(docs.sparkSession)
    known = (labels.where("toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
             .where(~held_out("_id")).checkpoint())
    labelled = docs.select("doc_id", "text").join(broadcast_if_few(known), F.col("doc_id") == F.col("_id")).drop("_id")
    scored = score_toxicity(docs, fit(labelled))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxic_from).cast("int").alias("predicted"), "evidence")
