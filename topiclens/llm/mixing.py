"""Mixing sources to target weights by Sainte-Laguë apportionment.

Sizes are counted in words.  Each source gets a target, the targets are dealt
out as equal blocks of words by highest quotients, first to sources and then to
the shards of each source, and every shard fills its quota from its documents
in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.tables import broadcast_if_few
from topiclens.session import checkpoint_root

#: A word is a run of characters other than U+0020 and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``(source, weight)``: sources by code point, null last, take ``weights`` in turn."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return (sources.select("source").distinct()
            .withColumn("weight", F.get(values, (turn % len(weights)).cast("int"))))


def source_targets(weighted: DataFrame, share: float, epochs: int) -> DataFrame:
    """Add ``target``: ``share`` of all sizes by weight, none above ``epochs`` times its source.

    ``weighted`` has ``(source, source_size, weight)``, one row per source.  What
    a full source cannot take is shared among the others by weight.  Taken in
    order of size per weight, the full sources come first; the first one with
    room sets the level (words per weight) for all that follow.
    """
    full = F.col("source_size") * epochs
    order = Window.orderBy("_full_at", F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / F.sum("weight").over(onwards))
    return (weighted.withColumn("_full_at", full / F.col("weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") < F.col("_full_at"),
                                               F.struct("_full_at", "_level"))).over(everything)["_level"])
            .withColumn("target", F.coalesce(F.least(full, F.col("weight") * F.col("_level")), full).cast("double"))
            .drop("_full_at", "_level"))


def apportion(parties: DataFrame, votes: str, seats: Column, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``quota``: ``seats`` of each group ``by`` dealt out by the highest quotients votes / (2 j - 1).

    With n parties, rounding the exact shares of ``seats - n/2`` and of
    ``seats + n/2`` bounds each quota from below and above, so only about two
    quotients per party are ranked, however many seats there are.
    """
    group = Window.partitionBy(*by)
    v = F.col(votes)
    share = v / F.sum(v).over(group)
    half = F.count(F.lit(1)).over(group) / 2
    bounds = (parties.withColumn("_seats", seats)
              .withColumn("_low", F.when(v > 0, F.floor(F.greatest(F.lit(0), F.col("_seats") - half) * share + 0.5))
                          .otherwise(0))
              .withColumn("_high", F.when(v > 0, F.floor((F.col("_seats") + half) * share + 0.5)).otherwise(0))
              .withColumn("_left", F.col("_seats") - F.sum("_low").over(group)))
    ranked = Window.partitionBy(*by).orderBy(F.desc("_quotient"), *[F.asc_nulls_last(c) for c in order])
    extra = F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high")))
    quotients = (bounds.withColumn("_seat", F.explode_outer(extra))
                 .withColumn("_quotient", F.when(F.col("_seat").isNotNull(), v / (2 * F.col("_seat") - 1)))
                 .withColumn("_won", (F.col("_quotient").isNotNull()
                                      & (F.row_number().over(ranked) <= F.col("_left"))).cast("long")))
    kept = [c for c in parties.columns if c not in order and c not in by]
    return (quotients.groupBy(*dict.fromkeys([*by, *order]))
            .agg(*[F.first(c).alias(c) for c in kept], (F.first("_low") + F.sum("_won")).alias("quota")))


def mix_sources(docs: DataFrame, weights: Sequence[float] | DataFrame = (3, 1, 2), share: float = 1.5,
                epochs: int = 2, block_words: int = 1, shard_words: int = 1 << 20, seed: int = 0) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  ``weights`` is ``(source, weight)`` with positive weights, or
    numbers that the sources take in turn.  Returns ``(doc_id, source, size,
    source_size, target, taken)``, one row per input row; ``taken`` counts
    repeats, and a document is never taken more than ``epochs`` times.

    A null source is a source of its own.  Null and blank texts have size 0 and
    nothing is taken from them.  Repeated rows count one by one.  An empty table
    gives an empty result.  The same rows and ``seed`` give the same mix.

    Targets are dealt out in blocks of ``block_words``; with larger blocks than one word, sources smaller
    than a block may get nothing.  A source is split into shards of about ``shard_words``, so a source that
    holds most of the corpus is filled by many tasks.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if not isinstance(weights, DataFrame):
        weights = cycled_weights(sources, weights)
    weights = weights.select(F.col("source").alias("_source"), "weight")
    weighted = sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(weighted, share, epochs)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    targets = apportion(targets, "target", blocks, [], ["source"]).withColumnRenamed("quota", "source_quota")
    targets = (targets.withColumn("shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words))
               .select(F.col("source").alias("_source"), "source_size", "target", "source_quota", "shards")
               .checkpoint())

    placed = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("turn", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("shard", F.pmod(F.xxhash64("turn"), F.col("shards"))))
    shards = (placed.groupBy("source", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota")))
    quotas = apportion(shards, "shard_size", F.col("source_quota"), ["source"], ["shard"])
    wanted = F.least(F.col("quota") * block_words, F.col("shard_size") * epochs)
    quotas = quotas.select(F.col("source").alias("_quota_source"), F.col("shard").alias("_shard"), "shard_size",
                           wanted.alias("wanted")).checkpoint()

    before = (Window.partitionBy("source", "shard").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("wanted") / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") - passes * F.col("shard_size")
                                        - F.col("start")))
    return (placed.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(quotas, F.col("source").eqNullSafe(F.col("_quota_source")) & (F.col("shard") == F.col("_shard")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + part).cast("long").alias("taken")))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word; spacing is kept."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n), "")


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix: whole copies for whole passes, and the first words for a part.

    Columns are those of ``docs``; a document taken twice gives two rows, one
    that is not taken none.  Rows of ``docs`` that repeat a ``doc_id`` are one document here.
    """
    taken = (mix.where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("size").alias("_size"), F.max("taken").alias("_taken")).checkpoint())
    copies = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size"))
    text = F.when(words == F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), words.cast("int")))
    return (docs.join(broadcast_if_few(taken), F.col("doc_id") == F.col("_id")).withColumn("_copy", F.explode(copies))
            .select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns]))
