"""Joining documents by the Jaccard similarity of their word shingles.

The join works in the metric space of Jaccard distance.  In a region, pivot
documents are compared with all others; a document near a pivot is linked to it
and needs no comparisons of its own unless the triangle inequality allows a
link across to another pivot's surroundings.  Unrelated documents all lie at
distance 1 from each other, where no pivot can part them, so the first regions
are the components of documents that share a MinHash band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow_text import mixed, shingles, slices, utf8
from topiclens.llm.components import connected_components
from topiclens.llm.tables import broadcast_if_few
from topiclens.session import checkpoint_root

#: MinHashes that make one band.
ROWS = 4


def bands_for(percent: int, missed: float = 1e-9) -> int:
    """Bands such that a pair at the threshold shares none with a probability below ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** ROWS))


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, begins) if len(begins) else np.zeros(0, np.uint64)


def set_keys(codes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A 16-byte key of each non-empty set of hashes, from two sums that don't depend on order; null if empty."""
    some = sizes > 0
    begins = (np.cumsum(sizes) - sizes)[some]
    keys = np.stack([_sums(codes, begins), _sums(mixed(codes ^ np.uint64(0x5851F42D4C957F2D)), begins)], axis=1)
    ends = np.concatenate([[0], np.cumsum(some * 16)]).astype(np.int32)
    valid = pa.array(some).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [valid, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])


def min_hash_bands(codes: np.ndarray, sizes: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band and non-empty set: ``ROWS`` minima under different multipliers, combined."""
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.zeros((len(begins), bands), np.uint64)
    multipliers = mixed(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for i, m in enumerate(multipliers if len(begins) else []):
        band = i // ROWS
        out[:, band] = mixed(out[:, band] + np.minimum.reduceat(codes * m, begins) + np.uint64(band))
    return out


def describe(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """``(doc_id, n_shingles, key, bands)``: the size, key and band hashes of each document's shingle set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, sizes = shingles(*utf8(part.column("text")), width)
                hashes = np.zeros((len(sizes), bands), np.uint64)
                hashes[sizes > 0] = min_hash_bands(codes, sizes, bands)
                ends = np.arange(0, len(sizes) * bands + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), set_keys(codes, sizes),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "key", "bands"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
                                 "key binary, bands array<long>")


class Region:
    """Shingle sets with an index from shingles to sets."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.begins = np.concatenate([[0], np.cumsum(sizes)])
        order = np.argsort(codes, kind="stable")
        _, self.shingle, counts = np.unique(codes, return_inverse=True, return_counts=True)
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.ends = np.concatenate([[0], np.cumsum(counts)])

    def around(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets that share a shingle with set ``i`` and are linked to it, and those at up to twice the distance."""
        mine = self.shingle[self.begins[i]:self.begins[i + 1]]
        begins, counts = self.ends[mine], self.ends[mine + 1] - self.ends[mine]
        at = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        common = np.bincount(self.owners[at], minlength=len(self.sizes))
        union = self.sizes + self.sizes[i] - common
        near = 100 * common >= self.percent * union
        window = 100 * common >= (2 * self.percent - 100) * union
        return np.flatnonzero(near), np.flatnonzero(window & (common > 0))


def link_classes(codes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The class of each shingle set: sets are in one class if a chain of links joins them.

    Every set is linked to a pivot or is one.  A link between sets of two pivots
    p and q puts either set within twice the link distance of the other's pivot,
    so only sets in such a window of a pivot of another class are compared too.
    """
    region = Region(codes, sizes, percent)
    root = np.arange(len(sizes))
    compared = np.zeros(len(sizes), bool)
    covered = np.zeros(len(sizes), bool)
    windows: list[tuple[int, np.ndarray]] = []

    def compare(i: int) -> None:
        near, window = region.around(i)
        classes = np.unique(root[near])
        root[np.isin(root, classes)] = classes[0]
        compared[i] = True
        covered[near] = True
        windows.append((i, window))

    for i in range(len(sizes)):
        if not covered[i]:
            compare(i)
    pending = True
    while pending:
        pending = False
        for pivot, window in list(windows):
            for i in window[~compared[window] & (root[window] != root[pivot])]:
                if root[i] != root[pivot] and not compared[i]:
                    compare(i)
                    pending = True
    return root


def link_sets(members: DataFrame, docs: DataFrame, width: int, percent: int, most_shingles: int) -> DataFrame:
    """``(u, v)``: keys of linked sets and of one set of their class, found region by region.

    A region of more than ``most_shingles`` is cut into blocks, and each pair of blocks is joined by a task.
    """
    sizes = members.groupBy(F.col("region").alias("_region")).agg(F.sum("n_shingles").alias("total")).checkpoint()
    blocks = F.ceil(F.col("total") * 2 / most_shingles)
    mine = F.pmod(F.xxhash64("key"), F.col("blocks"))
    members = (members.join(sizes, F.col("region") == F.col("_region"))
               .withColumn("blocks", F.when(F.col("total") <= most_shingles, 1).otherwise(blocks))
               .select(F.col("first_id").alias("_first_id"), F.col("key").alias("_key"), "region",
                       F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                   lambda b: F.struct(F.least(b, mine).alias("i"), F.greatest(b, mine).alias("j")))
                       .alias("pairs")).checkpoint())
    texts = (docs.select("doc_id", "text").join(broadcast_if_few(members), F.col("doc_id") == F.col("_first_id"))
             .select("text", "_key", "region", "pairs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, n = shingles(*utf8(part.column("text")), width)
                ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32) * 8
                sets = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])
                yield pa.RecordBatch.from_arrays([set_keys(codes, n), sets, *part.columns[1:]],
                                                 names=["key", "codes", *part.schema.names[1:]])

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table["key"].to_pylist()
        first = sorted({k: i for i, k in enumerate(keys)}.values())
        sets = [np.frombuffer(table["codes"][i].as_buffer(), np.uint64) for i in first]
        root = link_classes(np.concatenate(sets), np.array([len(s) for s in sets]), percent)
        return pa.table({"u": pa.array([keys[i] for i in first], pa.binary()),
                         "v": pa.array([keys[first[r]] for r in root], pa.binary())})

    sets = texts.mapInArrow(read, "key binary, codes binary, _key binary, region binary, "
                                  "pairs array<struct<i: long, j: long>>")
    return (sets.where("key = _key").select("key", "codes", "region", F.explode("pairs").alias("pair"))
            .groupBy("region", "pair.i", "pair.j").applyInArrow(join, "u binary, v binary"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, most_shingles: int = 4_000_000) -> DataFrame:
    """Group documents linked by chains of similar texts.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` hundredths.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  Returns ``(doc_id,
    n_shingles, component_id)``, one row per input row; ``component_id`` is the
    smallest ``doc_id`` of the group.

    A text with fewer words is one shingle.  Null texts and texts without words
    have none and are linked with nothing.  Equal sets are compared once, however
    many documents have them.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    described = describe(docs, width, bands_for(percent)).checkpoint()
    banded = described.where("key is not null").select("key", F.explode("bands").alias("band"))
    shared = (banded.groupBy(F.col("band").alias("_band")).agg(F.min("key").alias("least"), F.max("key").alias("most"))
              .where("least != most").select("_band", "least").checkpoint())
    candidates = (banded.join(broadcast_if_few(shared), F.col("band") == F.col("_band"))
                  .select(F.col("key").alias("u"), F.col("least").alias("v")))
    regions = connected_components(candidates)
    regions = regions.union(regions.select(F.col("root").alias("node"), "root").distinct()).checkpoint()
    members = (described.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
               .join(broadcast_if_few(regions), F.col("key") == F.col("node"))
               .select("key", "first_id", "n_shingles", F.col("root").alias("region")).checkpoint())
    links = link_sets(members, docs, width, percent, most_shingles).where("u != v").checkpoint()
    classes = connected_components(links).checkpoint()

    labelled = (described.join(broadcast_if_few(classes), F.col("key") == F.col("node"), "left")
                .select("doc_id", "n_shingles", F.coalesce("root", "key").alias("label")))
    groups = (labelled.where("label is not null").groupBy(F.col("label").alias("_label"))
              .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint())
    return (labelled.join(broadcast_if_few(groups), F.col("label") == F.col("_label"), "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of similar documents; columns are unchanged."""
    groups = similar_groups(docs, width, percent)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct().checkpoint()
    return docs.join(broadcast_if_few(dropped), F.col("doc_id") == F.col("_dropped"), "left_anti")
