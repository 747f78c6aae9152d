"""Removing passages that other documents already hold, by sliding spans of sentences.

At every sentence starts a span and ends another, each the shortest run of
several consecutive sentences with enough words, so the spans within a repeated
passage cover it from its first to its last sentence.  A first count over hashes alone
finds those that repeat, so only their spans are shuffled with their places.  Equal spans are found with one join
over the whole corpus; each but the first marks its sentences, and marked sentences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow_text import mixed, segment_hashes, slices, unspaced, utf8, words
from topiclens.session import checkpoint_root, new_run_dir

#: Most bytes of the bitmap of repeated spans that every task holds.
FILTER_BYTES = 32 << 20

#: Bytes that end a sentence at the end of a word.
_STOPS = np.isin(np.arange(256), list(b".!?"))
#: The last three bytes of the wide marks that end a sentence.
_WIDE_STOPS = [int.from_bytes(mark.encode(), "big") for mark in "。！？｡"]


def sentences(raw: np.ndarray, offsets: np.ndarray, most_words: int) -> tuple[np.ndarray, ...]:
    """``(hashes, word_starts, begins, ends, text)``: word hashes and places, and each sentence's words and text.

    A sentence ends at a full stop, question or exclamation mark before a space,
    at a line break, or after ``most_words``, so that long ones have parts to compare.
    In scripts written without spaces every character is a word, and a sentence
    ends at a wide mark or a space.
    """
    alone = unspaced(raw)
    hashes, starts, stops, counts = words(raw, offsets, alone)
    owner = np.repeat(np.arange(len(counts)), counts)
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    last = np.ones(len(starts), bool)
    last[:-1] = ((owner[1:] != owner[:-1]) | _STOPS[raw[stops[:-1] - 1]]
                 | (breaks[starts[1:]] > breaks[stops[:-1]]))
    if len(alone):
        single = np.searchsorted(starts, alone)
        code = (raw[alone].astype(int) << 16) + (raw[alone + 1].astype(int) << 8) + raw[alone + 2]
        spaced = starts[np.minimum(single + 1, len(starts) - 1)] > stops[single]
        last[single[np.isin(code, _WIDE_STOPS) | spaced]] = True
    first = np.ones(len(starts), bool)
    first[1:] = last[:-1]
    begun = np.flatnonzero(first)
    since = np.arange(len(starts)) - np.repeat(begun, np.diff(np.append(begun, len(starts))))
    begins = np.flatnonzero(since % most_words == 0)
    return hashes, starts, begins, np.append(begins[1:], len(starts)), owner[begins]


def text_spans(part: pa.RecordBatch, least_sentences: int, least_words: int,
               most_words: int) -> tuple[np.ndarray, ...]:
    """``(text, first, last, span, starts, ends, hashes)`` of the spans that start or end at each sentence of some texts.

    ``first`` and ``last`` number the sentences of a text, ``starts`` and ``ends`` are places in the word ``hashes``.
    """
    hashes, _, begins, ends, text = sentences(*utf8(part.column("text")), most_words)
    number = np.arange(len(begins))
    last = np.maximum(np.searchsorted(ends, begins + least_words), number + least_sentences - 1)
    first = np.minimum(np.searchsorted(begins, ends - least_words, side="right"), number - least_sentences + 2) - 1
    new = (first >= 0) & (last[first] != number)
    number, last = np.concatenate([number, first[new]]), np.concatenate([last, number[new]])
    fits = last < len(begins)
    fits[fits] = text[last[fits]] == text[number[fits]]
    number, last = number[fits], last[fits]
    owner, starts, ends = text[number], begins[number], ends[last]
    before = np.searchsorted(text, owner)
    return owner, number - before, last - before, segment_hashes(hashes, starts, ends), starts, ends, hashes


def repeated_bits(docs: DataFrame, size: tuple[int, int, int], most_bytes: int = FILTER_BYTES) -> np.ndarray:
    """A bitmap that has the leading bits of every span hash that occurs more than once.

    Only hashes are shuffled, and only the bitmap reaches the driver.  It takes eight bits per
    repeated span up to ``most_bytes``; a fuller one lets more single spans through, which are told apart later.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(text_spans(part, *size)[3].view(np.int64))], names=["span"])

    repeated = (docs.select("text").mapInArrow(read, "span long").groupBy("span").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("span").checkpoint())
    width = int(np.clip(np.ceil(np.log2(repeated.count() * 8 + 1)), 6, np.log2(most_bytes * 8)))
    cells = (repeated.select(F.shiftrightunsigned("span", 64 - width).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits"))
             .toPandas())
    bits = np.zeros(1 << width - 6, np.uint64)
    bits[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def has_bits(bits: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which hashes have their leading bits in the bitmap."""
    at = spans >> np.uint64(64 - int(np.log2(len(bits))) - 6)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def repeated_spans(docs: DataFrame, size: tuple[int, int, int]) -> DataFrame:
    """``(doc_id, first, last, span, check)``: the spans that may occur twice, written once; both hashes together name a span."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(repeated_bits(docs, size))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                *found, hashes = text_spans(part, *size)
                text, first, last, span, starts, ends = (x[has_bits(known.value, found[3])] for x in found)
                check = segment_hashes(mixed(hashes + np.uint64(1)), starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(span.view(np.int64)), pa.array(check.view(np.int64))],
                    names=["doc_id", "first", "last", "span", "check"])

    docs = docs.select("doc_id", "text")
    found = docs.mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, first int, last int, span long, check long")
    stored = new_run_dir(spark, "spans")
    found.write.parquet(stored)
    known.destroy()
    return spark.read.schema(found.schema).parquet(stored)


def remove_repeated_spans(docs: DataFrame, least_sentences: int = 2, least_words: int = 16,
                          most_words: int = 24) -> DataFrame:
    """Remove sentences covered by a span that occurs earlier, in a smaller ``doc_id`` or before in the same text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``(doc_id, text, sentences, removed)``, one row per input row, with the text
    that is left and the numbers of sentences and of removed ones.  Words are
    compared without regard to case and spacing; kept sentences are unchanged.

    A whole copy of an earlier text becomes empty.  Null texts stay null, and
    texts shorter than a span are never changed.  Rows that repeat a ``doc_id``
    count as one document.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    found = repeated_spans(docs, (least_sentences, least_words, most_words))
    place = F.struct("doc_id", "first")
    origins = (found.groupBy("span", "check").agg(F.min(place).alias("origin"), F.max(place).alias("end"))
               .where("origin != end").select("span", "check", "origin").checkpoint())  # stored, so a hot span's join can be split
    marked = (found.join(origins, ["span", "check"]).where(place != F.col("origin"))
              .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("first", "last")).alias("marks")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = utf8(part.column("text"))
                _, starts, begins, _, text = sentences(raw, offsets, most_words)
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
                texts, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
                for i, marks in enumerate(part.column("marks").to_pylist()):
                    if marks:
                        n = bounds[i + 1] - bounds[i]
                        change = np.zeros(n + 1, int)
                        np.add.at(change, [min(m["first"], n) for m in marks], 1)
                        np.add.at(change, [min(m["last"] + 1, n) for m in marks], -1)
                        kept = np.cumsum(change[:-1]) == 0
                        at = np.append(starts[begins[bounds[i]:bounds[i + 1]]], offsets[i + 1])
                        texts[i] = b"".join(raw[a:b].tobytes() for a, b, k in zip(at, at[1:], kept) if k).decode("utf-8")
                        removed[i] = n - kept.sum()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(bounds)), pa.array(removed)],
                    names=["doc_id", "text", "sentences", "removed"])

    joined = docs.select("doc_id", "text").join(marked, F.col("doc_id") == F.col("_id"), "left")
    return joined.select("doc_id", "text", "marks").mapInArrow(
        clean, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, sentences long, removed long")
