"""Language identification with interpolated Kneser-Ney character models.

One model per language is trained from labelled texts.  All models share one
sorted array of hashed character n-grams per order, beside a matrix with every
language's log probability, so a text is scored for all languages in one pass.
The language with the lowest cross-entropy per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from topiclens.llm.arrow_text import mixed, slices, utf8

UNKNOWN = "und"
#: Symbols per n-gram; four 16-bit symbols fill one 64-bit number.
ORDER = 4
#: Bits per symbol that a text may cost above the dearest labelled texts left out of training.
ROOM = 4.0
#: One in so many labelled texts is left out to see what new texts of its language cost.
LEFT_OUT = 16
_SYMBOLS: list[np.ndarray] = []


def _symbols() -> np.ndarray:
    """Each code point's 16-bit symbol: its lower-case letter, or 0 for anything that is no letter.

    Letters beyond the Basic Multilingual Plane share the symbols of its private-use area.
    """
    if not _SYMBOLS:
        table = np.zeros(0x110000, np.uint64)
        for code in range(0x110000):
            if chr(code).isalpha():
                low = ord(chr(code).lower()[0])
                table[code] = low if low < 0x10000 else 0xE000 + low % 0x1900
        _SYMBOLS.append(table)
    return _SYMBOLS[0]


def grams_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, text)``: each symbol packed with the three before it, and the text it belongs to.

    Runs of non-letters become one 0, and every text is led by zeros.
    """
    raw, offsets = utf8(column)
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]
    text = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(starts))
    symbols = _symbols()[codes]
    keep = symbols > 0
    keep[1:] |= keep[:-1] & (text[1:] == text[:-1])
    symbols, text = symbols[keep], text[keep]
    grams = symbols.copy()
    for back in range(1, ORDER):
        same = text[back:] == text[:-back]
        grams[back:] |= np.where(same, symbols[:-back], np.uint64(0)) << np.uint64(16 * back)
    return grams, text


def last(grams: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` symbols of packed n-grams."""
    return grams & np.uint64((1 << 16 * n) - 1)


@dataclass
class SortedHashes:
    """A sorted array of hashes with the first place of each leading-bits bucket."""

    keys: np.ndarray
    begins: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray) -> SortedHashes:
        bits = max(4, int(len(keys)).bit_length() + 1)
        shift = np.uint64(64 - bits)
        begins = np.searchsorted(keys >> shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        return cls(keys, begins, shift)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        bucket = (wanted >> self.shift).astype(np.int64)
        place, end = self.begins[bucket], self.begins[bucket + 1]
        found = np.full(len(wanted), -1, np.int32)
        left = np.flatnonzero(place < end)
        while len(left):
            here = place[left]
            same = self.keys[here] == wanted[left]
            found[left[same]] = here[same]
            place[left] += 1
            left = left[~same & (here + 1 < end[left])]
        return found


def _indexed(grams: np.ndarray, values: np.ndarray) -> tuple[SortedHashes, np.ndarray]:
    """An index of n-grams and their log2 values; the last row, all zeros, answers for place -1."""
    keys = mixed(grams)
    order = np.argsort(keys)
    rows = np.log2(values[order]).astype(np.float32)
    return SortedHashes.of(keys[order]), np.vstack([rows, np.zeros((1, rows.shape[1]), np.float32)])


@dataclass
class LanguageModels:
    """Log2 probabilities of the n-grams of each order, and of leaving each context, per language."""

    languages: list[str]
    grams: list[tuple[SortedHashes, np.ndarray]]
    contexts: list[tuple[SortedHashes, np.ndarray]]
    unseen: np.ndarray
    entropy: np.ndarray
    spread: np.ndarray
    limit: np.ndarray

    def log2(self, grams: np.ndarray) -> np.ndarray:
        """Each language's log2 probability of the last symbol of each n-gram, given those before."""
        index, values = self.grams[ORDER - 1]
        found = index.find(mixed(grams))
        out = values[found]
        left = np.flatnonzero(found < 0)
        for n in range(ORDER - 1, -1, -1):
            if not len(left):
                break
            rest = grams[left]
            if n:
                index, values = self.contexts[n]
                out[left] += values[index.find(mixed(last(rest >> np.uint64(16), n)))]
                index, values = self.grams[n - 1]
                found = index.find(mixed(last(rest, n)))
                out[left] += values[found]
                left = left[found < 0]
            else:
                out[left] += self.unseen
        return out

    def costs(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(entropy, excess, n, letters)``: each text's bits per symbol in every language, what they exceed that
        language's own texts by, its number of symbols, and whether it has letters.
        """
        grams, text = grams_of(column)
        n = np.bincount(text, minlength=len(column)).astype(float)
        sums = np.zeros((len(column), len(self.languages)))
        step = max(1, 800_000 // len(self.languages))
        for i in range(0, len(grams), step):
            begins = np.flatnonzero(np.diff(text[i:i + step], prepend=-1))
            np.add.at(sums, text[i:i + step][begins],
                      np.add.reduceat(self.log2(grams[i:i + step]), begins, axis=0, dtype=float))
        letters = np.zeros(len(column), bool)
        letters[text[last(grams, 1) > 0]] = True
        entropy = -sums / np.maximum(n, 1)[:, None]
        excess = entropy - self.entropy - 3 * self.spread / np.sqrt(np.maximum(n, 1))[:, None]
        return entropy, excess, n, letters

    def predict(self, column: pa.Array) -> pd.DataFrame:
        """``(lang_pred, score, cross_entropy)`` of each text."""
        entropy, excess, n, letters = self.costs(column)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        lead = np.clip((entropy - lowest[:, None]) * n[:, None], 0, 500)
        posterior = 1 / np.exp2(-lead).sum(axis=1)
        over = excess[np.arange(len(best)), best] - self.limit[best]
        typical = 1 / (1 + np.exp2(np.clip(4 * over, -60, 60)))
        return pd.DataFrame({"lang_pred": np.where(letters, np.array(self.languages, object)[best], UNKNOWN),
                             "score": np.where(letters, posterior * typical, 0.0),
                             "cross_entropy": np.where(letters, lowest, np.nan)})


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, left_out, gram, n)``: how often each packed n-gram occurs in a language's texts, left out or not."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                kinds = list(zip(part.column("lang").to_pylist(), part.column("left_out").to_pylist()))
                for kind in set(kinds):
                    grams, _ = grams_of(part.column("text").filter(pa.array([k == kind for k in kinds])))
                    grams, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([kind[0]] * len(n), pa.string()),
                                                      "left_out": pa.array([kind[1]] * len(n), pa.bool_()),
                                                      "gram": pa.array(grams.view(np.int64)), "n": pa.array(n)})

    return (labelled.select("lang", "left_out", "text")
            .mapInArrow(count, "lang string, left_out boolean, gram long, n long")
            .groupBy("lang", "left_out", "gram").agg(F.sum("n").alias("n")))


def build_models(counts: pd.DataFrame) -> LanguageModels | None:
    """Interpolated Kneser-Ney models from ``(lang, gram, n)``; None without counts."""
    if not len(counts):
        return None
    languages = sorted(counts["lang"].unique())
    size = len(languages)
    lang = np.searchsorted(languages, counts["lang"])
    grams, n = counts["gram"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(float)
    levels = {ORDER: (grams, lang, n)}
    for width in range(ORDER - 1, 0, -1):  # lower orders count the different symbols seen before each n-gram
        pairs = pd.DataFrame({"gram": last(levels[width + 1][0], width), "lang": levels[width + 1][1]})
        pairs = pairs.groupby(["gram", "lang"], as_index=False).size()
        levels[width] = pairs["gram"].to_numpy(), pairs["lang"].to_numpy(), pairs["size"].to_numpy(float)
    symbols = len(np.unique(levels[1][0])) + 1
    shorter, lower = np.zeros(1, np.uint64), np.full((1, size), 1 / symbols)
    index, contexts = [], []
    for width in range(1, ORDER + 1):
        grams_n, lang_n, n_n = levels[width]
        rows, row = np.unique(grams_n, return_inverse=True)
        before, context = np.unique(rows >> np.uint64(16), return_inverse=True)
        once, twice = (np.bincount(lang_n[n_n == k], minlength=size) + 0.5 for k in (1, 2))
        discount = once / (once + 2 * twice)
        total, kept, own = np.zeros((len(before), size)), np.zeros((len(before), size)), np.zeros((len(rows), size))
        own[row, lang_n] = n_n - discount[lang_n]
        np.add.at(total, (context[row], lang_n), n_n)
        np.add.at(kept, (context[row], lang_n), n_n - discount[lang_n])
        leave = np.where(total > 0, 1 - kept / np.maximum(total, 1), 1.0)
        lower = (own / np.maximum(total, 1)[context]
                 + leave[context] * lower[np.searchsorted(shorter, last(rows, width - 1))])
        shorter = rows
        if width == 1:
            unseen = np.log2(leave[0] / symbols).astype(np.float32)
        index.append(_indexed(rows, lower))
        contexts.append(_indexed(before, leave))
    bits = -np.log2(lower[np.searchsorted(shorter, grams), lang])
    weight = np.bincount(lang, n, size)
    entropy = np.bincount(lang, n * bits, size) / weight
    spread = np.sqrt(np.bincount(lang, n * (bits - entropy[lang]) ** 2, size) / weight)
    return LanguageModels(languages, index, contexts, unseen, entropy, spread, np.full(size, ROOM))


def dearest(texts: DataFrame, models: LanguageModels) -> dict[str, float]:
    """By language, the excess in bits per symbol that 99 in 100 labelled texts stay under; the last may be mislabelled."""
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(shared.value.languages)}
        for batch in batches:
            for part in slices(batch):
                _, excess, _, letters = shared.value.costs(part.column("text"))
                langs = part.column("lang").to_pylist()
                rows = [i for i, lang in enumerate(langs) if letters[i] and lang in place]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([langs[i] for i in rows], pa.string()),
                    "excess": pa.array([excess[i, place[langs[i]]] for i in rows], pa.float64())})

    found = texts.select("lang", "text").mapInArrow(read, "lang string, excess double")
    return {r["lang"]: r["most"] for r in found.groupBy("lang").agg(F.percentile_approx("excess", 0.99).alias("most")).collect()}


def train(labelled: DataFrame) -> LanguageModels | None:
    """Train on every row of ``labelled`` that has a ``lang`` and letters in its ``text``; None if no row has.

    Every n-gram counts and is kept, so the models grow with the different
    sequences of ``ORDER`` letters that the texts hold; these reach the driver
    and each task.  How much a text may cost follows from labelled texts scored
    by models that were trained without them.
    """
    labelled = (labelled.where("lang is not null and text is not null")
                .select("lang", "text", (F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0).alias("left_out")))
    counts = gram_counts(labelled).toArrow().to_pandas()
    models = build_models(counts.groupby(["lang", "gram"], as_index=False)["n"].sum())
    others = build_models(counts[~counts["left_out"].astype(bool)])
    if others:
        most = dearest(labelled.where("left_out"), others)
        models.limit = ROOM + np.array([max(0.0, most.get(lang, 0.0)) for lang in models.languages])
    return models


def identify(docs: DataFrame, models: LanguageModels | None, prefix: str = "") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cross_entropy`` to ``docs``, judging by ``text`` alone.

    ``score`` is the probability of the chosen language against the others,
    lowered towards 0 when the text is less predictable than that language's
    own texts.  Null texts and texts without letters get ``und`` and 0, and so
    does everything when there is no model.  Columns of ``docs`` with these
    names are replaced unless ``prefix`` makes the new names differ.
    """
    added = {f"{prefix}lang_pred": "string", f"{prefix}score": "double", f"{prefix}cross_entropy": "double"}
    docs = docs.drop(*added)
    if models is None:
        blank = [F.lit(UNKNOWN), F.lit(0.0), F.lit(None).cast("double")]
        return docs.select("*", *[v.alias(k) for k, v in zip(added, blank)])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.RecordBatch.from_pandas(shared.value.predict(part.column("text")), preserve_index=False)
                yield pa.RecordBatch.from_arrays([*part.columns, *found.columns],
                                                 names=[*part.schema.names, *added])

    schema = StructType([*docs.schema, *[StructField(k, StringType() if v == "string" else DoubleType())
                                         for k, v in added.items()]])
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, cross_entropy)``, learned from the rows not held out."""
    models = train(docs.where(~held_out()))
    scored = identify(docs.select("doc_id", "text"), models)
    return scored.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy")


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with at least ``least_score``; columns are unchanged.

    Without a labelled row no language can be told from another, and every document stays.
    """
    models = train(docs)
    if models is None:
        return docs
    return identify(docs, models, prefix="_").where(F.col("_score") >= least_score).select(*docs.columns)
