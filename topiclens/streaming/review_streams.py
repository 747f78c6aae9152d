"""Incremental corpus statistics and labelling over the review feed.

Reviews may be delivered more than once; each review counts once, from its
first arrival (deduplicated in the state store; the daily counts, which
need the earliest copy, keep a table of seen reviews instead).  Per-batch increments are written under ``out``; the current
result is the sum of all increments, which a reader can compute at any time.
A batch takes ``files_per_trigger`` files of the landing folder; raise it for
feeds of many small files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topiclens.functions.text import tokens
from topiclens.functions.time import utc_date
from topiclens.operators import lloyd
from topiclens.operators.features import count_features
from topiclens.streaming import seen
from topiclens.streaming.common import (REVIEW_SCHEMA, deduplicated_feed, read_epochs, read_feed, run_batches,
                                        write_epoch)

LATE_AFTER_HOURS = 48
SEEN_SCHEMA = "review_id bigint, loaded_at timestamp"


def _checkpoint(out: str, checkpoint: str | None) -> str:
    return checkpoint or f"{out}/_checkpoint"


def stream_word_counts(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                       available_now: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """``(term, n)``: corpus-wide term counts kept current as reviews arrive."""
    def handle(batch: DataFrame, epoch: int) -> None:
        inc = (batch.select(F.explode(tokens("text")).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
        write_epoch(inc, f"{out}/increments", epoch)

    feed = deduplicated_feed(spark, landing, REVIEW_SCHEMA, "review_id", files_per_trigger)
    run_batches(feed, handle, _checkpoint(out, checkpoint), available_now)
    return current_word_counts(spark, out)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    inc = read_epochs(spark, f"{out}/increments", "term string, n long")
    if inc is None:
        return spark.createDataFrame([], "term string, n long")
    return inc.groupBy("term").agg(F.sum("n").cast("long").alias("n"))


def stream_document_frequency(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                              available_now: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """``(term, df, n_docs)``: document frequencies and the document count, kept current."""
    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.persist()
        inc = (new.select(F.explode(F.array_distinct(tokens("text"))).alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
        write_epoch(inc, f"{out}/increments", epoch)
        write_epoch(new.agg(F.count(F.lit(1)).alias("docs")), f"{out}/documents", epoch)
        new.unpersist()

    feed = deduplicated_feed(spark, landing, REVIEW_SCHEMA, "review_id", files_per_trigger)
    run_batches(feed, handle, _checkpoint(out, checkpoint), available_now)
    inc = read_epochs(spark, f"{out}/increments", "term string, df long")
    docs = read_epochs(spark, f"{out}/documents", "docs long")
    n_docs = docs.agg(F.sum("docs")).first()[0] if docs is not None else 0
    if inc is None:
        return spark.createDataFrame([], "term string, df long, n_docs long")
    return (inc.groupBy("term").agg(F.sum("df").cast("long").alias("df"))
            .withColumn("n_docs", F.lit(int(n_docs or 0)).cast("long")))


def stream_daily_term_counts(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                             available_now: bool = True, late_after_hours: int = LATE_AFTER_HOURS,
                             files_per_trigger: int = 1, compact_every: int = 50) -> DataFrame:
    """``(day, term, n)`` by UTC posting day; reviews first loaded too late go to ``out/late``.

    The record of reviews already seen is compacted after every ``compact_every`` batches; 0 leaves it to
    ``compact_seen_reviews``.

    Copies arrive in load order, so a review's first copy is its earliest;
    if that copy is late, every later copy is too.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        new = seen.first_arrivals(batch, epoch, f"{out}/seen", "review_id", "loaded_at")
        delay = F.unix_micros("loaded_at") - F.unix_micros("posted_at")
        flagged = new.withColumn("delay_hours", delay / F.lit(3_600_000_000.0))
        late = flagged.where(F.col("delay_hours") > late_after_hours)
        write_epoch(late.select("review_id", "business_id", "posted_at", "loaded_at", "delay_hours"),
                    f"{out}/late", epoch)
        on_time = flagged.where(F.col("delay_hours") <= late_after_hours)
        inc = (on_time.select(utc_date("posted_at").alias("day"), F.explode(tokens("text")).alias("term"))
               .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n")))
        write_epoch(inc, f"{out}/increments", epoch)
        new.unpersist()
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_seen_reviews(spark, out)

    run_batches(read_feed(spark, landing, REVIEW_SCHEMA, files_per_trigger), handle, _checkpoint(out, checkpoint), available_now)
    inc = read_epochs(spark, f"{out}/increments", "day date, term string, n long")
    if inc is None:
        return spark.createDataFrame([], "day date, term string, n long")
    return inc.groupBy("day", "term").agg(F.sum("n").cast("long").alias("n"))


def compact_seen_reviews(spark: SparkSession, out: str) -> None:
    """Replace the many small files in which the daily counts record the reviews they have seen by few."""
    seen.compact_seen(spark, f"{out}/seen", SEEN_SCHEMA)


def seen_reviews(spark: SparkSession, out: str) -> DataFrame:
    """``(review_id, first_loaded_at)``: every review that the daily counts have seen, late ones included."""
    record = seen.all_seen(spark, f"{out}/seen", SEEN_SCHEMA)
    if record is None:
        record = spark.createDataFrame([], SEEN_SCHEMA)
    return record.select("review_id", F.col("loaded_at").alias("first_loaded_at"))


def trained_centroids(docs: DataFrame, k: int = 5, max_iter: int = 20, seed: int = lloyd.DEFAULT_SEED) -> DataFrame:
    """``(term, c)``: word-count centroids of seeded K-Means on ``docs(review_id, text)``."""
    tok = docs.select("review_id", tokens("text").alias("tokens"))
    seeds = lloyd.seed_documents(docs, k, seed)
    lloyd.require_seeds(seeds, k)
    run = lloyd.lloyd_kmeans(count_features(tok, compact=True), tok.select("review_id"), seeds, k, max_iter)
    return lloyd.centroid_table(run.centroids, k)


def kept_centroids(spark: SparkSession, out: str, train: Callable[[], DataFrame]) -> DataFrame:
    """The centroids of the labeller that writes to ``out``: trained on its first start, read back on later ones.

    Their folder is named under ``out/trained`` only once it is complete.
    """
    try:
        saved = spark.read.schema("name string").parquet(f"{out}/trained").first()
    except AnalysisException:
        saved = None
    name = saved["name"] if saved else uuid.uuid4().hex
    if not saved:
        train().select("term", "c").write.parquet(f"{out}/centroids/{name}")
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{out}/trained")
    return spark.read.schema("term string, c array<double>").parquet(f"{out}/centroids/{name}")


def stream_assign_reviews(spark: SparkSession, landing: str, out: str, centroids: DataFrame, k: int,
                          since: str | None = None, checkpoint: str | None = None,
                          available_now: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """Label arriving reviews with the nearest of fixed word-count centroids.

    ``centroids`` is ``(term, c)`` with k slots; take them from
    ``kept_centroids``, so that a restart labels by the same ones.
    Reviews posted before ``since`` (ISO date, UTC) are not labelled.  Labels
    go to ``out/labels``; per (posting day, cluster) counts to ``out/daily``.
    """
    C = centroids.select("term", "c").persist()
    cn, rows = lloyd.centroid_norms(C, k)
    since_ts = dt.datetime.fromisoformat(since).replace(tzinfo=dt.timezone.utc) if since else None

    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.persist()
        new_since = new.where(F.col("posted_at") >= F.lit(since_ts)) if since_ts is not None else new
        tok = new_since.select("review_id", "posted_at", tokens("text").alias("tokens"))
        x = count_features(tok)
        labels = lloyd.label_nearest(x, tok, C, cn, k, c_rows=rows)
        write_epoch(labels, f"{out}/labels", epoch)
        got = spark.read.parquet(f"{out}/labels/epoch={epoch}")
        daily = (got.join(tok.select("review_id", "posted_at"), "review_id")
                 .groupBy(utc_date("posted_at").alias("day"), "cluster_id").agg(F.count(F.lit(1)).alias("n")))
        write_epoch(daily, f"{out}/daily", epoch)
        new.unpersist()

    feed = deduplicated_feed(spark, landing, REVIEW_SCHEMA, "review_id", files_per_trigger)
    run_batches(feed, handle, _checkpoint(out, checkpoint), available_now)
    C.unpersist()
    labels = read_epochs(spark, f"{out}/labels", "review_id long, cluster_id int, sq_dist double")
    if labels is None:
        return spark.createDataFrame([], "review_id long, cluster_id int, sq_dist double")
    return labels.select("review_id", "cluster_id", "sq_dist")


def daily_cluster_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(day, cluster_id, n)`` from the labeller's per-batch counts."""
    daily = read_epochs(spark, f"{out}/daily", "day date, cluster_id int, n long")
    if daily is None:
        return spark.createDataFrame([], "day date, cluster_id int, n long")
    return daily.groupBy("day", "cluster_id").agg(F.sum("n").cast("long").alias("n"))


def streaming_kmeans(spark: SparkSession, landing: str, out: str, k: int = 5, decay: float = 0.9,
                     seed: int = lloyd.DEFAULT_SEED, checkpoint: str | None = None,
                     available_now: bool = True, files_per_trigger: int = 1) -> DataFrame:
    """Word-count K-Means whose centres follow the stream, older batches fading by ``decay``.

    Reviews are kept under ``out/early`` until they hold k distinct texts, which
    seed the centres (MD5 order); then all of them count as one batch.  For each batch, with m_j new members summing to s_j:
    n_j <- decay * n_j + m_j and c_j <- (decay * n_j_old * c_j + s_j) / n_j;
    a cluster without new members keeps its centre.  Centres and weights are
    written per batch under ``out/centres``; returns the latest centres
    ``(cluster_id, term, weight)``.
    """
    def latest_before(epoch: int):
        saved = read_epochs(spark, f"{out}/centres", "term string, c array<double>, n array<double>")
        if saved is None:
            return None
        prior = saved.where(F.col("epoch") < epoch)
        last = prior.agg(F.max("epoch")).first()[0]
        return None if last is None else prior.where(F.col("epoch") == last).drop("epoch")

    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.persist()
        tok = new.select("review_id", "text", tokens("text").alias("tokens"))
        x = count_features(tok)
        state = latest_before(epoch)
        if state is None:
            write_epoch(new.select("review_id", "text"), f"{out}/early", epoch)
            early = read_epochs(spark, f"{out}/early", "review_id long, text string")
            early = early.where(F.col("epoch") <= epoch).drop("epoch")
            tok = early.select("review_id", "text", tokens("text").alias("tokens"))
            x = count_features(tok)
            seeds = lloyd.seed_documents(tok, k, seed)
            if seeds.count() < k:
                new.unpersist()
                return
            init = (x.join(seeds, "review_id").groupBy("term").agg(
                *[F.sum(F.when(F.col("cluster_id") == j + 1, F.col("weight"))).alias(f"s{j}") for j in range(k)]))
            c = F.array(*[F.coalesce(F.col(f"s{j}"), F.lit(0.0)) for j in range(k)])
            state = init.select("term", c.alias("c"), F.array(*[F.lit(0.0)] * k).alias("n"))
        C = state.select("term", "c")
        n_old = state.select("n").first()["n"]
        cn, rows = lloyd.centroid_norms(C, k)
        labels = lloyd.label_nearest(x, tok, C, cn, k, c_rows=rows).persist()  # read for the sizes and for the sums
        m = labels.groupBy("cluster_id").count().collect()
        sizes = [0] * k
        for r in m:
            sizes[r["cluster_id"] - 1] = int(r["count"])
        sums = (x.join(labels, "review_id").groupBy("term").agg(
            *[F.sum(F.when(F.col("cluster_id") == j + 1, F.col("weight"))).alias(f"s{j}") for j in range(k)]))
        merged = sums.join(C, "term", "full")
        n_new = [decay * n_old[j] + sizes[j] for j in range(k)]
        c = F.array(*[
            (F.coalesce(F.col("c")[j], F.lit(0.0)) if sizes[j] == 0 else
             (F.coalesce(F.col("c")[j], F.lit(0.0)) * F.lit(decay * n_old[j]) + F.coalesce(F.col(f"s{j}"), F.lit(0.0)))
             / F.lit(n_new[j]))
            for j in range(k)])
        nxt = merged.select("term", c.alias("c")).where(F.exists("c", lambda v: v != 0))
        write_epoch(nxt.withColumn("n", F.array(*[F.lit(float(v)) for v in n_new])), f"{out}/centres", epoch)
        labels.unpersist()
        new.unpersist()

    feed = deduplicated_feed(spark, landing, REVIEW_SCHEMA, "review_id", files_per_trigger)
    run_batches(feed, handle, _checkpoint(out, checkpoint), available_now)
    final = latest_before(1 << 62)
    if final is None:
        return spark.createDataFrame([], "cluster_id int, term string, weight double")
    return (final.select("term", F.posexplode("c").alias("pos", "weight")).where(F.col("weight") != 0)
            .select((F.col("pos") + 1).cast("int").alias("cluster_id"), "term", "weight"))
