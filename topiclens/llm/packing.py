"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and a rest.  How the rests share
sequences is a cutting-stock problem over their length histogram, which is
solved by column generation: a linear program chooses how often to use each
pattern of lengths, and a knapsack recursion finds patterns worth adding.  Only
the histogram reaches Spark's driver; pieces find their places by their rank
among the pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from topiclens.llm.arrow_text import slices
from topiclens.session import new_run_dir

#: How the tokenizer splits lower-cased text in Latin letters: letters, single digits, endings after an apostrophe, the rest.
_LETTERS, _DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
_WORDS = re.compile(rf"[{_LETTERS}]+|[{_DIGITS}]|'(?:s|t|re|ve|m|ll|d)|[^ \t-\r\x85\xa0{_LETTERS}{_DIGITS}]+")
#: Text that the tokenizer must see whole: other scripts, and what may be a special token.
_WHOLE = re.compile("[^\x00-\u024f]|<\\|")
_ENCODERS: dict[int, WordEncoder] = {}


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts word by word with a byte-level BPE tokenizer, remembering the words it has seen."""

    def __init__(self, definition: str, most_words: int = 500_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def learn(self, words: list[str]) -> None:
        """Encode new words with the vocabulary's merges alone; they need no more normalising or splitting."""
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(w.encode().decode("latin-1").translate(self.letters))] for w in words]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.places) > self.most_words:
            self.forget()
        small = [t.lower() for t in texts]  # some capitals below U+0250 have small letters above
        whole = {i: self.whole(t) for i, t in enumerate(texts) if _WHOLE.search(small[i])}
        split = [[] if i in whole else _WORDS.findall(t) for i, t in enumerate(small)]
        words = [w for ws in split for w in ws]
        new = list(set(words) - self.places.keys())
        if new:
            self.learn(new)
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        begins, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begins - total[:-1], sizes)]
        bounds = total[np.concatenate([[0], np.cumsum([len(ws) for ws in split])]).astype(np.int64)]
        return [whole[i] if i in whole else ids[bounds[i]:bounds[i + 1]] for i in range(len(texts))]


def encoder_of(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def largest_id(definition: str, end_id: int) -> int:
    """The largest id that a tokenizer gives, or ``end_id`` if that is larger."""
    from tokenizers import Tokenizer
    return max(end_id, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                  unit: int = 8) -> DataFrame:
    """Tokenise ``docs`` and cut each document into full pieces of ``capacity`` ids and a rest.

    Returns ``(doc_id, start, length, doc_tokens, ids, ids_crc32, task, kind,
    rank)``.  ``kind`` is the length in units, rounded up, and ``rank`` numbers
    the pieces of one kind within the task that made them.  ``ids`` are 16-bit
    numbers, those from 32768 on as negative ones, if the vocabulary is small enough.
    """
    text = Path(tokenizer_file).read_text(encoding="utf-8")
    definition = docs.sparkSession.sparkContext.broadcast(text)
    small = largest_id(text, end_id) < 1 << 16

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_of(definition.value)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity // unit + 2, np.int64)
        for batch in batches:
            for part in slices(batch):
                texts = encoder.encode(pc.fill_null(part.column("text"), "").to_pylist())
                texts = [np.append(ids, np.int32(end_id)) for ids in texts]
                n = np.array([len(ids) for ids in texts])
                pieces = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(n[row] - start, capacity)
                ids = np.concatenate(texts)
                ends = np.cumsum(length)
                kind = -(-length // unit)
                order = np.argsort(kind, kind="stable")
                counts = np.bincount(kind, minlength=len(seen))
                rank = np.empty(len(kind), np.int64)
                rank[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
                rank += seen[kind]
                seen += counts
                raw = memoryview(ids.astype("<u4").tobytes())
                ids = ids.astype(np.uint16).view(np.int16) if small else ids
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "start": pa.array(start),
                    "length": pa.array(length), "doc_tokens": pa.array(n[row]),
                    "ids": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids)),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - k):4 * e]) for e, k in zip(ends, length)], pa.int64()),
                    "task": pa.array(np.full(len(row), task), pa.int32()), "kind": pa.array(kind, pa.int32()),
                    "rank": pa.array(rank)})

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(cut, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, start long, length long, "
                                f"doc_tokens long, ids array<{'smallint' if small else 'int'}>, ids_crc32 long, "
                                "task int, kind int, rank long")


def best_pattern(values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1, 2, ... that fits in ``room``, by knapsack recursion."""
    best, taken = np.zeros(room + 1), np.zeros(room + 1, int)
    for space in range(1, room + 1):
        options = values[:space] + best[space - 1::-1][:len(values[:space])]
        size = int(options.argmax())
        best[space], taken[space] = options[size], size + 1
        if best[space - 1] >= best[space]:
            best[space], taken[space] = best[space - 1], 0
    pattern, space = np.zeros(len(values), int), room
    while space > 0:
        if taken[space]:
            pattern[taken[space] - 1] += 1
        space -= max(taken[space], 1)
    return best[room], pattern


def cutting_patterns(demand: np.ndarray, gap: float = 1e-4, most_rounds: int = 5000) -> list[tuple[int, np.ndarray]]:
    """``(copies, pattern)`` that use up ``demand[i]`` items of size ``i + 1`` in bins of size ``len(demand)``.

    Column generation with a revised simplex: each round prices the sizes, and
    the best pattern at these prices enters unless the plan is within ``gap``
    of the optimum.  Copies are rounded down, and what is left over goes into
    bins largest first.
    """
    room = len(demand)
    used = np.flatnonzero(demand)
    fits = room // (used + 1)
    columns = np.diag(fits).astype(float)
    inverse = np.diag(1 / fits) if len(used) else np.zeros((0, 0))
    copies = demand[used] / fits
    for _ in range(most_rounds if len(used) else 0):
        values = np.zeros(room)
        values[used] = np.maximum(inverse.sum(axis=0), 0)
        worth, pattern = best_pattern(values, room)
        if worth <= 1 + gap:
            break
        entering = pattern[used].astype(float)
        change = inverse @ entering
        with np.errstate(divide="ignore", invalid="ignore"):
            leaving = int(np.where(change > 1e-9, copies / change, np.inf).argmin())
        step = copies[leaving] / change[leaving]
        copies = np.maximum(copies - step * change, 0)
        copies[leaving] = step
        columns[:, leaving] = entering
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    plan = []
    left = demand.astype(int).copy()
    for column, n in zip(columns.T, np.floor(copies + 1e-6).astype(int)):
        pattern = np.zeros(room, int)
        pattern[used] = np.rint(column)
        n = min([n, *(left[pattern > 0] // pattern[pattern > 0])])
        if n > 0:
            plan.append((int(n), pattern))
            left -= n * pattern
    while left.any():
        pattern, space = np.zeros(room, int), room
        for size in range(room, 0, -1):
            n = min(left[size - 1], space // size)
            pattern[size - 1] = n
            space -= n * size
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((n, pattern))
        left -= n * pattern
    return plan


def place_ranges(plan: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """``(kind, first_rank, last_rank, each, sequence)``: which ranks of a kind fill which sequences."""
    rows, next_rank, sequence = [], {}, 0
    for copies, pattern in plan:
        for i in np.flatnonzero(pattern):
            first, each = next_rank.get(i, 0), int(pattern[i])
            next_rank[i] = first + copies * each
            rows.append((int(i) + 1, first, next_rank[i] - 1, each, sequence))
        sequence += copies
    return pd.DataFrame(rows, columns=["kind", "first_rank", "last_rank", "each", "sequence"])


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   unit: int = 8) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids with little padding.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids are those of its text and then ``end_id``; a null text counts
    as empty.  Returns one row per piece: ``(doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids)``.  Only documents longer than
    ``capacity`` are cut.  Rows that repeat a ``doc_id`` are packed one by one.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "pieces")
    cut = cut_documents(docs, tokenizer_file, capacity, end_id, unit)
    cut.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(cut.schema).parquet(folder)

    per_task = pieces.groupBy("kind", "task").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = per_task.groupBy("kind").agg(F.sum("n").alias("n")).toPandas()
    demand = np.zeros(-(-capacity // unit), int)
    demand[histogram["kind"] - 1] = histogram["n"]
    ranges = place_ranges(cutting_patterns(demand))
    ranges = spark.createDataFrame(ranges, "kind int, first_rank long, last_rank long, each long, sequence long")
    before = Window.partitionBy("kind").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("kind", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    placed = (pieces.join(offsets, ["kind", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
              .join(F.broadcast(ranges), "kind").where("rank between first_rank and last_rank")
              .withColumn("sequence_id", F.col("sequence") + F.expr("(rank - first_rank) div each")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Shuffled as 16-bit numbers, the ids take half the room.
    small = placed.schema["ids"].dataType.elementType == ShortType()
    ids = F.transform("ids", lambda i: i.cast("int").bitwiseAND(0xFFFF)) if small else F.col("ids")
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", ids.alias("ids")))
