"""Documents as compact sparse vectors, and K-Means passes over them.

A document is one row: its term ids and weights as packed numbers.  A pass
reads these rows once.  Each task measures its documents against all centroids and
adds them up per cluster, so that only sums leave it and nothing is joined or
shuffled per document.  The cluster a document had before is found from the
centroids before.  Every task holds all centroids, so their size has a limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.operators.corpus import ordered_ids
from topiclens.operators.features import TermWeights

#: Weights that are measured at once, so that they stay in the processor's cache.
_CHUNK = 1 << 15
#: Sums that travel in one row.
_BLOCK = 1 << 15
#: From so many centroids on, a document is multiplied with all of them at once.
_MANY = 16
#: Estimated bytes of a term in a broadcast table.
_TERM_BYTES = 100
#: Bytes of a group's term in a vocabulary, whose distinct terms are held once.
_KEY_BYTES = 24


@dataclass
class Centroids:
    """``weights[slot, term id]`` and ``norms[slot, group]``, the squared lengths; infinite where a group has no such slot."""

    weights: np.ndarray
    norms: np.ndarray

    def by_term(self, slots: Sequence[int]) -> np.ndarray:
        """``weights[term id, slot]`` of some slots, kept for the next documents."""
        if getattr(self, "_slots", None) != list(slots):
            self._slots, self._by_term = list(slots), np.ascontiguousarray(self.weights[list(slots)].T)
        return self._by_term


def _packed(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of numbers between two ``ends``."""
    offsets = (ends * numbers.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4)
    size = np.dtype(kind).itemsize
    count = int(ends[-1] - ends[0]) // size
    return np.frombuffer(data, kind, count, int(ends[0])) if count else np.zeros(0, kind), np.diff(ends) // size


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows ``(keys..., id, w)`` of one document as one row of packed numbers."""
    for batch in batches:
        n = batch.num_rows
        if n:
            first = np.ones(n, bool)
            first[1:] = False
            for key in batch.columns[:-2]:
                first[1:] |= pc.not_equal(key.slice(1), key.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(first)
            ends = np.append(starts, n)
            ids, weights = (column.to_numpy(zero_copy_only=False) for column in batch.columns[-2:])
            yield pa.RecordBatch.from_arrays(
                [*[key.take(pa.array(starts)) for key in batch.columns[:-2]],
                 _packed(ids.astype(np.int32), ends), _packed(weights.astype(np.float64), ends)],
                [*batch.schema.names[:-2], "terms", "weights"])


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each document's terms, so that equal documents have equal distances to the last digit."""
    for batch in batches:
        ids, sizes = _unpacked(batch.column("terms"), np.int32)
        w, _ = _unpacked(batch.column("weights"), np.float64)
        order = np.lexsort((w, ids, np.repeat(np.arange(len(sizes)), sizes)))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], _packed(ids[order], ends), _packed(w[order], ends)],
                                         batch.schema.names)


def _squared(ids: np.ndarray, w: np.ndarray, sizes: np.ndarray, group: np.ndarray, centroids: Centroids,
             slots: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances ``[slot, document]``, infinite outside ``slots``, and the documents' squared lengths."""
    some = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[some]
    xn = np.zeros(len(sizes))
    if len(ids):
        xn[some] = np.add.reduceat(w * w, starts)
    sq = np.full((len(centroids.weights), len(sizes)), np.inf)
    many = len(slots) >= _MANY
    for j in slots:
        sq[j] = xn + centroids.norms[j].take(group)
        if len(ids) and not many:
            sq[j, some] -= 2 * np.add.reduceat(centroids.weights[j].take(ids) * w, starts)
    if many:
        # A term's weights lie side by side, so each term is looked up once for all centroids.
        table, products, start = centroids.by_term(slots), np.zeros((len(sizes), len(slots))), 0
        for row, size in enumerate(sizes.tolist()):
            np.dot(w[start:start + size], table.take(ids[start:start + size], axis=0), out=products[row])
            start += size
        sq[list(slots)] -= 2 * products.T
    return np.maximum(sq, 0), xn


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(keys, copies, group, ids, weights, sizes)`` of a few documents at a time."""
    for batch in batches:
        copies, group = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("copies", "group"))
        ids, sizes = _unpacked(batch.column("terms"), np.int32)
        w, _ = _unpacked(batch.column("weights"), np.float64)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        # A document without terms counts as one weight, so that a chunk has an end.
        cuts = np.flatnonzero(np.diff((ends[:-1] + np.arange(len(sizes))) // _CHUNK)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
            if b > a:
                # NumPy looks places up faster by numbers of its own index type.
                yield (batch.slice(a, b - a).columns[:-4], copies[a:b], group[a:b], ids[ends[a]:ends[b]].astype(np.intp),
                       w[ends[a]:ends[b]], sizes[a:b])


def _lists(values: np.ndarray) -> pa.Array:
    """An array of lists from the rows of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


@dataclass
class _Vocabulary:
    """The terms of every group: ``places`` numbers the distinct terms, ``keys`` are group and place as one sorted number."""

    places: pd.Index
    keys: np.ndarray
    ids: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, terms: pd.DataFrame) -> _Vocabulary:
        """From rows ``(group, term, id, factor)``."""
        places, names = pd.factorize(terms["term"])
        keys = terms["group"].to_numpy(np.int64) * len(names) + places
        order = np.argsort(keys)
        return cls(pd.Index(names), keys[order], terms["id"].to_numpy(np.int64)[order], terms["factor"].to_numpy(float)[order])

    def vectors(self, lists: pa.Array, group: np.ndarray, shares: bool) -> list[pa.Array]:
        """The packed term ids, in order, and weights of documents given as lists of tokens."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        tokens = lists.flatten().dictionary_encode()
        place = self.places.get_indexer(tokens.dictionary.to_pandas()).take(tokens.indices.to_numpy())
        row, width = np.repeat(np.arange(len(lists)), lengths), max(1, len(self.places))
        known = place >= 0
        pairs, n = np.unique(row[known] * width + place[known], return_counts=True)
        row, place = np.divmod(pairs, width)
        keys = group.take(row) * width + place
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1) if len(self.keys) else np.zeros(0, int)
        known = self.keys.take(at) == keys
        row, at, n = row[known], at[known], n[known]
        weights = (n / lengths.take(row) if shares else n) * self.factors.take(at)
        ids, some = self.ids.take(at), weights != 0
        row, ids, weights = row[some], ids[some], weights[some]
        order = np.argsort(row * (int(self.ids.max(initial=0)) + 1) + ids, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(lists)))])
        return [_packed(ids[order].astype(np.int32), ends), _packed(weights[order], ends)]


def _added(table: pa.Table) -> pa.Table:
    """The sum of all rows of one block."""
    total = sum(np.frombuffer(value.as_buffer(), np.float64) for value in table.column("sums"))
    return pa.table({"block": table.column("block").slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})


class DocumentVectors:
    """The vectors of all documents and the terms they use, stored for several passes.

    ``features``: (by..., doc, term, w), or the weights of tokenized documents, which then become vectors where
    they lie; ``documents``: (by..., doc); ``runs``: the slots of each run.
    ``store`` writes a table and returns it.  ``centres`` may hold terms that no document has.
    """

    def __init__(self, features: DataFrame | TermWeights, documents: DataFrame, by: Sequence[str], doc: str, runs: Sequence[range],
                 k_col: Column, store: Callable[[DataFrame], DataFrame], limit: int, centres: DataFrame | None = None):
        self.spark, self.by, self.keys, self.runs = documents.sparkSession, list(by), [*by, doc], list(runs)
        self.k, self.limit, self.k_col, self.store = runs[-1].stop, limit, k_col, store
        self.features, self.documents = features, documents.select(*self.keys)
        self.filled = " AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)
        if isinstance(features, TermWeights):
            known = features.factors.where("factor != 0").select(*by, "term", "factor")
        else:
            self.features = features.where(self.filled)
            known = self.features.select(*by, "term").distinct().withColumn("factor", F.lit(1.0))
        if centres is not None:
            known = known.union(centres.select(*by, "term", F.lit(0.0))).groupBy(*by, "term").agg(F.sum("factor").alias("factor"))
        self.terms = store(ordered_ids(known, [*by, "term"], "id"))
        self.n_terms = self.terms.count()

    def fits(self) -> bool:
        """Whether a task can hold the centroids."""
        return self.n_terms * self.k * 8 <= self.limit

    def _joined(self) -> DataFrame:
        """``(keys..., copies, terms, weights)`` from rows of features."""
        terms = F.broadcast(self.terms) if self.n_terms * _TERM_BYTES <= self.limit else self.terms
        rows = self.features.join(terms, [*self.by, "term"]).select(*self.keys, F.col("id").cast("int"), "w")
        kinds = ", ".join(f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in self.keys)
        pieces = rows.mapInArrow(_pieces, f"{kinds}, terms binary, weights binary")
        return self._whole(self.documents.select(*self.keys, F.lit(1).alias("copies"), F.lit(None).alias("v")).union(
            pieces.select(*self.keys, F.lit(0), F.struct("terms", "weights"))))

    def _whole(self, pieces: DataFrame) -> DataFrame:
        """One row for each document from pieces ``(keys..., copies, v)``."""
        joined = [F.expr(f"aggregate(v.{name}, X'', (a, b) -> concat(a, b))").alias(name) for name in ("terms", "weights")]
        whole = (pieces.groupBy(*self.keys).agg(F.sum("copies").alias("copies"), F.collect_list("v").alias("v"))
                 .where("copies > 0").select(*self.keys, "copies", *joined))
        return whole.mapInArrow(_in_order, whole.schema)

    def _counted(self) -> DataFrame:
        """``(keys..., copies, terms, weights)`` from tokens; each document is counted and weighed where it lies."""
        tokens, shares = self.features.tokens, self.features.shares
        terms, number = self.terms, F.lit(0)
        if self.by:
            groups = [tuple(row) for row in self.terms.select(*self.by).distinct().collect()]
            kinds = ", ".join(f"`{c}` {self.terms.schema[c].dataType.simpleString()}" for c in self.by)
            numbers = F.broadcast(self.spark.createDataFrame([(*key, i) for i, key in enumerate(groups)], f"{kinds}, _group int"))
            terms, tokens = terms.join(numbers, self.by), tokens.join(numbers, self.by, "left")
            number = F.coalesce("_group", F.lit(-1))
        words = terms.select(number.alias("group"), "term", "id", "factor").toPandas()
        shared = self.spark.sparkContext.broadcast(_Vocabulary.of(words))

        def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group = batch.column("group").to_numpy().astype(np.int64)
                found = shared.value.vectors(batch.column("tokens"), group, shares)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *found], [*batch.schema.names[:-2], "terms", "weights"])

        rows = tokens.select(*self.keys, F.lit(1).cast("long").alias("copies"), number.alias("group"),
                             F.expr(f"if({self.filled}, tokens, array())").alias("tokens"))
        kinds = ", ".join(f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in self.keys)
        vectors = rows.mapInArrow(weighed, f"{kinds}, copies long, terms binary, weights binary")
        # A table that groups the documents may name one twice.
        return self._whole(vectors.select(*self.keys, "copies", F.struct("terms", "weights").alias("v"))) if self.by else vectors

    def prepare(self, most_groups: int) -> bool:
        """Store the vectors; False if there are too many groups."""
        if not isinstance(self.features, TermWeights):
            vectors = self.store(self._joined())
        elif self.n_terms * (_KEY_BYTES if self.by else _TERM_BYTES) <= self.limit:
            vectors = self.store(self._counted())
        else:
            self.features = self.features.rows(self.keys).where(self.filled).withColumnRenamed("weight", "w").where("w != 0")
            vectors = self.store(self._joined())
        if self.by:
            found = vectors.groupBy(*self.by).agg(F.sum("copies").alias("docs")).where(
                " AND ".join(f"`{c}` IS NOT NULL" for c in self.by))
            if found.count() * self.k > most_groups:
                return False
            found = found.select(*self.by, self.k_col.alias("own")).collect()
        else:
            found = [(self.k,)]
        self.groups = [tuple(row)[:-1] for row in found]
        own = np.array([row[-1] for row in found], int)
        self.missing = np.where(np.arange(self.k)[:, None] < own, 0.0, np.inf) if self.by else np.zeros((self.k, 1))
        self.term_group = np.zeros(self.n_terms, np.int32)
        if self.by:
            numbers = self.spark.createDataFrame([(*key, i) for i, key in enumerate(self.groups)], ", ".join(
                [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in self.by] + ["group int"]))
            vectors = vectors.join(F.broadcast(numbers), self.by)
            of = self.terms.join(F.broadcast(numbers), self.by).select("id", "group").toPandas()
            self.term_group[of["id"]] = of["group"]
        else:
            vectors = vectors.withColumn("group", F.lit(0))
        self.vectors = vectors.select(*self.keys, "copies", "group", "terms", "weights")
        return True

    def _centroids(self, weights: np.ndarray) -> Centroids:
        norms = [np.bincount(self.term_group, c * c, len(self.groups)) for c in weights]
        return Centroids(weights, np.array(norms).reshape(self.k, -1) + self.missing)

    def at_documents(self, seeds: DataFrame) -> Centroids:
        """Centroids at the documents of ``(by..., doc, slot)``, slots from 0."""
        weights = np.zeros((self.k, self.n_terms))
        for row in self.vectors.join(seeds, self.keys).select("slot", "terms", "weights").toLocalIterator():
            np.add.at(weights[row["slot"]], np.frombuffer(row["terms"], np.int32), np.frombuffer(row["weights"]))
        return self._centroids(weights)

    def at_weights(self, centres: DataFrame) -> Centroids:
        """Centroids from ``(by..., cluster_id, term, weight)``, ids from 1."""
        weights = np.zeros((self.k, self.n_terms))
        found = centres.join(self.terms, [*self.by, "term"]).select("cluster_id", "id", F.col("weight").cast("double"))
        rows = found.where(F.col("cluster_id").between(1, self.k)).toPandas()
        np.add.at(weights, (rows["cluster_id"].to_numpy() - 1, rows["id"].to_numpy()), rows["weight"].to_numpy())
        return self._centroids(weights)

    def step(self, now: Centroids, before: Centroids | None, live: Sequence[int]) -> tuple[Centroids, np.ndarray, np.ndarray, np.ndarray]:
        """One pass of the ``live`` runs.

        Returns the members' means, an empty cluster keeping its centroid, then ``sizes[slot, group]``, and per
        live run and group how many documents moved and the squared error against ``now``.
        """
        runs, n_terms, n_groups = [self.runs[r] for r in live], self.n_terms, len(self.groups)
        width, k = n_terms + 3 * n_groups, self.k
        slots = [j for run in runs for j in run]
        shared = self.spark.sparkContext.broadcast((now, before))

        def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, before = shared.value
            sums = np.zeros(k * width)
            for _, copies, group, ids, w, sizes in _chunks(batches):
                sq, _ = _squared(ids, w, sizes, group, now, slots)
                old = None if before is None else _squared(ids, w, sizes, group, before, slots)[0]
                scaled = w * np.repeat(copies, sizes)
                for run in runs:
                    best = sq[run.start:run.stop].argmin(axis=0)
                    moved = copies if old is None else copies * (best != old[run.start:run.stop].argmin(axis=0))
                    row = (run.start + best) * width
                    np.add.at(sums, np.repeat(row, sizes) + ids, scaled)
                    np.add.at(sums, row + n_terms + group, copies.astype(float))
                    own = run.start * width + n_terms + group
                    np.add.at(sums, own + n_groups, moved.astype(float))
                    np.add.at(sums, own + 2 * n_groups, copies * sq[run.start + best, np.arange(len(best))])
            for block, start in enumerate(range(0, len(sums), _BLOCK)):
                part = sums[start:start + _BLOCK]
                if part.any():
                    yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "sums": pa.array([part.tobytes()], pa.binary())})

        tasks = self.vectors.coalesce(2 * self.spark.sparkContext.defaultParallelism)
        added = tasks.mapInArrow(tally, "block int, sums binary").groupBy("block").applyInArrow(_added, "block int, sums binary")
        total = np.zeros(k * width)
        for row in added.collect():
            part = np.frombuffer(row["sums"])
            total[row["block"] * _BLOCK:][:len(part)] = part
        shared.destroy()
        total = total.reshape(k, width)
        sizes, moved, error = (total[:, n_terms + i * n_groups:][:, :n_groups] for i in range(3))
        weights = now.weights.copy()
        for j in slots:
            members = sizes[j].take(self.term_group)
            np.divide(total[j, :n_terms], members, out=weights[j], where=members > 0)
        first = [run.start for run in runs]
        return self._centroids(weights), sizes.astype(int), moved[first].astype(int), error[first]

    def _measure(self, now: Centroids, before: Centroids | None, columns: Callable, schema: str) -> DataFrame:
        """Rows ``(keys..., columns)``, one for each document."""
        shared, every = self.spark.sparkContext.broadcast((now, before)), range(self.k)
        names = self.keys

        def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, before = shared.value
            for keys, copies, group, ids, w, sizes in _chunks(batches):
                sq, xn = _squared(ids, w, sizes, group, now, every)
                old = None if before is None else _squared(ids, w, sizes, group, before, every)[0]
                found = columns(sq, old, xn)
                batch = pa.RecordBatch.from_arrays([*keys, *found.values()], [*names, *found])
                yield batch.take(pa.array(np.repeat(np.arange(len(copies)), copies))) if copies.max() > 1 else batch

        kinds = ", ".join(f"`{key}` {self.vectors.schema[key].dataType.simpleString()}" for key in self.keys)
        return self.vectors.mapInArrow(measured, f"{kinds}, {schema}")

    def labels(self, now: Centroids, before: Centroids | None = None) -> DataFrame:
        """``(by..., doc, cl, was, sq)``: per run the nearest cluster, the one before and the squared distance."""
        runs = self.runs

        def nearest(sq: np.ndarray, old: np.ndarray | None, xn: np.ndarray) -> dict[str, pa.Array]:
            def best(d: np.ndarray) -> np.ndarray:
                return np.stack([d[run.start:run.stop].argmin(axis=0) + 1 for run in runs], axis=1).astype(np.int32)
            cl = best(sq)
            least = np.stack([sq[run.start:run.stop].min(axis=0) for run in runs], axis=1)
            return {"cl": _lists(cl), "was": _lists(np.zeros_like(cl) if old is None else best(old)), "sq": _lists(least)}
        return self._measure(now, before, nearest, "cl array<int>, was array<int>, sq array<double>")

    def distances(self, now: Centroids) -> DataFrame:
        """``(by..., doc, xn, sq)``: the squared distance to each slot, and the document's squared length."""
        return self._measure(now, None, lambda sq, old, xn: {"xn": pa.array(xn), "sq": _lists(np.ascontiguousarray(sq.T))},
                             "xn double, sq array<double>")

    def table(self, centroids: Centroids) -> DataFrame:
        """``(by..., term, c)`` with one weight for each slot."""
        shared = self.spark.sparkContext.broadcast(centroids.weights)

        def weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.ascontiguousarray(shared.value[:, batch.column(batch.num_columns - 1).to_numpy()].T)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _lists(found)], [*batch.schema.names[:-1], "c"])

        names = [*self.by, "term"]
        kinds = ", ".join(f"`{c}` {self.terms.schema[c].dataType.simpleString()}" for c in names)
        return self.terms.select(*names, "id").mapInArrow(weights, f"{kinds}, c array<double>")
