"""Groups of spelling variants: frequent words and the rare words one letter away from them.

For every word the letters' edits are generated and looked up in Bloom filters of the
vocabulary, one filter for each word length, which all tasks hold.  Only the edits that
a filter knows are joined with the vocabulary, which removes its false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.session import checkpoint_root

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of words once A-Z are lower-cased, with the accented letters of Latin-1.
LETTERS = "a-zÀ-ÿ"
#: Bytes of all filters together.  A vocabulary of over 30 million words fills them more densely: more of the
#: generated edits are then joined in vain, and none is lost.
FILTER_BYTES = 64 << 20
#: Words that share a filter's block of 64 bits, on average.
PER_BLOCK = 4
#: Words of this length and longer share one filter.
LONG = 40
#: Letters of words whose edits are tested at once.
CELLS = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_rng = np.random.default_rng(0)
#: The bits that a word sets in its block: 5 places drawn for each of 4096 patterns.
_PATTERNS = np.bitwise_or.reduce(np.uint64(1) << _rng.integers(0, 64, (4096, 5), dtype=np.uint64), axis=1)


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: runs of Latin letters with at least that length and number of occurrences.

    Only A-Z are lower-cased.  Null texts hold no words; repeated rows count each time.
    """
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    factors = np.full(length, _BASE, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bit pattern of hashes."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), _PATTERNS[mixed & np.uint64(4095)]


def _by_length(words: pd.Series) -> Iterator[tuple[int, pd.Series]]:
    """Words of one length at a time, few enough to hold ``CELLS`` letters."""
    for length, same in words.groupby(words.str.len()):
        step = max(1, CELLS // length)
        for i in range(0, len(same), step):
            yield length, same.iloc[i:i + step]


def vocabulary_filters(vocabulary: DataFrame, most_bytes: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """Blocked Bloom filters of ``vocabulary.word`` by length, at most ``most_bytes`` together.

    Tasks compute the bits and Spark combines them, so only the filters reach the driver.
    """
    length = F.least(F.char_length("word"), F.lit(LONG))
    sizes = {row["length"]: row["n"] for row in
             vocabulary.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()}
    words_per_block = max(PER_BLOCK, sum(sizes.values()) * 8 / most_bytes)
    blocks = {length: int(n / words_per_block) + 1 for length, n in sizes.items()}

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in _by_length(batch["word"]):
                shard = min(length, LONG)
                hashes = (_code_points(words.tolist(), length) * _powers(length)).sum(axis=1, dtype=np.uint64)
                block, pattern = _place(hashes, blocks[shard])
                yield pd.DataFrame({"length": shard, "block": block.astype(np.int64), "bits": pattern.view(np.int64)})

    filled = (vocabulary.select("word").mapInPandas(bits, "length int, block long, bits long")
              .groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas())
    filters = {length: np.zeros(n, dtype=np.uint64) for length, n in blocks.items()}
    for length, rows in filled.groupby("length"):
        filters[length][rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return filters


def known_edits(words: list[str], length: int, filters: dict[int, np.ndarray],
                letters: np.ndarray) -> Iterator[tuple[int, str]]:
    """``(index of the word, edit)`` for each edit of words of one length that a filter knows.

    A letter is deleted or replaced by a greater one, so of two near words just one finds the other.
    """
    codes, powers = _code_points(words, length), _powers(length)
    terms = codes * powers
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]

    def known(hashes: np.ndarray, new_length: int) -> np.ndarray:
        blocks = filters.get(min(new_length, LONG))
        if blocks is None:
            return np.zeros(hashes.shape, dtype=bool)
        block, pattern = _place(hashes, len(blocks))
        return (blocks[block] & pattern) == pattern

    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    shorter = known(before - terms + (whole - before) * _INVERSE, length - 1)
    shorter[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # deleting either of two equal letters gives the same word
    for i, at in zip(*np.nonzero(shorter)):
        yield i, words[i][:at] + words[i][at + 1:]
    for letter in letters:
        smaller = codes < letter
        replaced = known(whole + (letter - codes) * powers, length) & smaller
        for i, at in zip(*np.nonzero(replaced)):
            yield i, words[i][:at] + chr(letter) + words[i][at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of words that one inserted, deleted or replaced letter parts, both ways.

    ``vocabulary`` is a stored table of distinct, non-empty words ``(word, n)``.
    """
    letters = (vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
               .where("letter != ''").toPandas()["letter"])
    letters = np.array(sorted(map(ord, letters)), dtype=np.uint64)
    filters = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filters(vocabulary))

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in _by_length(batch["word"]):
                found = pd.DataFrame(known_edits(words.tolist(), length, filters.value, letters), columns=["at", "near"])
                rows = batch.loc[words.index[found["at"].astype(int)]]
                yield pd.DataFrame({"word": rows["word"].to_numpy(), "n": rows["n"].to_numpy(),
                                    "near": found["near"].astype(str).to_numpy()})

    found = vocabulary.select("word", "n").mapInPandas(edits, "word string, n long, near string")
    pairs = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                            F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def variant_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual spelling of every word.

    ``words`` holds distinct, non-null words and their counts, ``(word, n)``; other
    columns are ignored.  Returns one row per word: ``(word, form, root, n, n_near,
    form_n)``.  A word's ``form`` is the most frequent word that differs from it in one
    inserted, deleted or replaced letter (ties: the first by code points), if that is
    at least ``ratio`` times as frequent; else null.  ``root`` follows forms to the last.  ``n_near``
    counts the words one letter away.  An empty table gives an empty result.

    Forms grow by ``ratio`` at each step, so a chain is short; jumping over known roots
    ends it after a few joins of the words that have a form.
    """
    checkpoint_root(words.sparkSession)
    vocabulary = words.select("word", "n").checkpoint()
    best = (near_words(vocabulary).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    usual = -F.col("best.n") >= F.col("n") * ratio
    formed = (vocabulary.join(best, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"))
              .checkpoint())
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(after, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        if roots.where("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return (formed.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
