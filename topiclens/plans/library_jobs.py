"""Hashed TF-IDF clustering with Spark ML: K-Means and Bisecting K-Means.

Defaults follow the batch jobs: k=8, max_iter=20, seed 42, 2^20 hash
buckets.  Labels for K-Means are the nearest fitted centre (ties to the
lower id); Bisecting K-Means labels come from walking its split tree, which
can differ from the nearest leaf.  Reports rank each cluster's terms by
occurrences among its members' original tokens.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.hashing import DEFAULT_NUM_FEATURES
from topiclens.operators import bisecting, corpus, features, library, lloyd, metrics
from topiclens.operators.corpus import ordered_ids
from topiclens.plans.inputs import documents, with_tokens
from topiclens.session import new_run_dir
from topiclens.sources.report_io import report_document, write_report

K = 8
MAX_ITER = 20
SEED = library.LIBRARY_SEED
ALGORITHMS = {"K": "K-Means", "B": "Bisecting K-Means"}


@dataclass
class HashedCorpus:
    tokens: DataFrame       # (review_id, tokens)
    rows: DataFrame         # (review_id, term=bucket, weight)
    vectors: DataFrame      # (review_id, features) over the compact dimensions
    dims: DataFrame         # (bucket, dim): buckets that occur, numbered 0..n_dims-1
    n_dims: int
    num_features: int
    idf: DataFrame          # (bucket, idf)
    n_docs: int


def compact_dimensions(rows: DataFrame, bucket: str = "bucket") -> tuple[DataFrame, int]:
    """Number the buckets that occur in some document 0..n-1, in bucket order.

    A dimension that is zero in every document changes no distance and no
    mean, so K-Means over the compact space fits the same centres as over
    all ``num_features`` buckets while its dense centres are n long, not
    ``num_features`` long.  The table has at most ``num_features`` rows.
    """
    dims = ordered_ids(rows.select(bucket).distinct(), [bucket], "dim").select(
        bucket, F.col("dim").cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    return dims, dims.count()


def hashed_corpus(spark: SparkSession, folder: str | DataFrame, num_features: int = DEFAULT_NUM_FEATURES,
                  extra: tuple[str, ...] = ()) -> HashedCorpus:
    docs = documents(spark, folder, *extra)
    tok = with_tokens(docs, *extra).persist(StorageLevel.MEMORY_AND_DISK)
    htf = features.hashed_tf(tok, num_features)
    n_docs = tok.count()
    idf = features.smoothed_idf(htf, n_docs).select("bucket", "idf")
    x = features.hashed_tf_idf(htf, idf, num_features).persist(StorageLevel.MEMORY_AND_DISK)
    rows = x.select("review_id", F.col("bucket").alias("term"), "weight")
    dims, n_dims = compact_dimensions(rows.select(F.col("term").alias("bucket")))
    side = F.broadcast(dims) if num_features * 16 <= features.BROADCAST_BUCKET_BYTES else dims
    compact = rows.join(side.withColumnRenamed("bucket", "term"), "term")
    vectors = library.sparse_vectors(compact, tok, max(n_dims, 1), index="dim").persist(
        StorageLevel.MEMORY_AND_DISK)
    return HashedCorpus(tok, rows, vectors, dims, n_dims, num_features, idf, n_docs)


def centres_by_bucket(hc: HashedCorpus, model, index: str = "term") -> tuple[DataFrame, int]:
    """Fitted centres as (cluster_id, index=bucket, weight) rows, and their count."""
    spark = hc.tokens.sparkSession
    arrays = library.centre_arrays(model)
    rows = library.centre_rows(spark, arrays, "dim")
    side = F.broadcast(hc.dims) if hc.num_features * 16 <= features.BROADCAST_BUCKET_BYTES else hc.dims
    return rows.join(side, "dim").select("cluster_id", F.col("bucket").alias(index), "weight"), len(arrays)


def save_model(hc: HashedCorpus, model, path: str) -> None:
    """Save all that ``label_reviews`` needs to a new folder ``path``, and Spark ML's own form under ``path/model``.

    The settings are written last, so a folder that has them is complete.
    """
    if hasattr(model, "write"):
        model.write().save(f"{path}/model")
    centres, n_centres = centres_by_bucket(hc, model, "bucket")
    centres.write.parquet(f"{path}/centres")
    hc.idf.write.parquet(f"{path}/idf")
    settings = hc.tokens.sparkSession.createDataFrame([(hc.n_docs, n_centres, hc.num_features)],
                                                      "n_docs long, n_centres int, num_features int")
    settings.coalesce(1).write.parquet(f"{path}/settings")


def label_reviews(docs: DataFrame, path: str) -> DataFrame:
    """``(review_id, cluster_id, sq_dist)``: the nearest centre of the model saved in ``path``, ties to the lower id.

    ``docs`` has a unique ``review_id`` and ``text``.  Terms get the saved IDF,
    and a bucket unseen in training ln(N + 1).
    """
    spark = docs.sparkSession
    saved = spark.read.parquet(f"{path}/settings").first()
    idf = spark.read.schema("bucket int, idf double").parquet(f"{path}/idf")
    centres = (spark.read.schema("cluster_id int, bucket int, weight double").parquet(f"{path}/centres")
               .withColumnRenamed("bucket", "term"))
    tok = with_tokens(docs)
    idf_or_unseen = F.coalesce("idf", F.log(F.lit(saved["n_docs"] + 1.0)))
    rows = (features.hashed_tf(tok, saved["num_features"]).join(idf, "bucket", "left")
            .select("review_id", F.col("bucket").alias("term"), (F.col("n") * idf_or_unseen).alias("weight")))
    return lloyd.FixedCentres(rows, tok.select("review_id"), centres, saved["n_centres"]).nearest()


def _check(mode: str, k: int, max_iter: int) -> None:
    if mode not in ALGORITHMS:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(ALGORITHMS)}")
    lloyd.check_arguments(k, max_iter)


def fit_and_label(hc: HashedCorpus, mode: str, k: int, max_iter: int, seed: int):
    """Fit the model and label every document: (model, centres, assignment)."""
    spark = hc.tokens.sparkSession
    model = (library.fit_kmeans(hc.vectors, k, max_iter, seed) if mode == "K"
             else library.fit_bisecting_kmeans(hc.vectors, k, max_iter, seed))
    centres, n = centres_by_bucket(hc, model)
    docs = hc.tokens.select("review_id")
    if mode == "K" or not hasattr(model, "transform"):
        assign = lloyd.FixedCentres(hc.rows, docs, centres, n).nearest()
    else:
        labels = model.transform(hc.vectors).select("review_id", (F.col("prediction") + 1).alias("cluster_id"))
        centres = metrics.member_means(hc.rows, labels)
        assign = lloyd.FixedCentres(hc.rows, docs, centres, n).distance_to(labels)
    return model, centres, assign


def library_report(tokens: DataFrame, assign: DataFrame, k: int, mode: str,
                   report_path: str | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Per-cluster rows (cluster_id, size, error, wssse, terms); also writes the JSON report.

    ``counted`` (review_id) restricts sizes, errors and terms to those
    documents while wssse stays the total over all documents.
    """
    total = assign.agg(F.coalesce(F.sum("sq_dist"), F.lit(0.0))).first()[0]
    members = assign if counted is None else assign.join(counted.select("review_id"), "review_id")
    ranked = metrics.top_terms_by_frequency(tokens, members, 10)
    summary = (metrics.cluster_summary(members, ranked, k)
               .withColumn("wssse", F.lit(float(total))))
    path = report_path or new_run_dir(tokens.sparkSession, "report")
    write_report(report_document(summary, ALGORITHMS[mode]), path)
    return summary


def run_library_report(spark: SparkSession, folder: str, mode: str, k: int, max_iter: int, seed: int,
                       num_features: int, report_path: str | None = None,
                       distinct_only: bool = False) -> DataFrame:
    _check(mode, k, max_iter)
    hc = hashed_corpus(spark, folder, num_features)
    _, _, assign = fit_and_label(hc, mode, k, max_iter, seed)
    counted = corpus.distinct_documents(hc.tokens) if distinct_only else None
    return library_report(hc.tokens, assign, k, mode, report_path, counted)


def kmeans_hashed_report_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                             seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                             report_path: str | None = None) -> DataFrame:
    return run_library_report(spark, folder, "K", k, max_iter, seed, num_features, report_path)


def bisecting_kmeans_hashed_report_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                                       seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                                       report_path: str | None = None) -> DataFrame:
    return run_library_report(spark, folder, "B", k, max_iter, seed, num_features, report_path)


def bisecting_kmeans_sparse_job(spark: SparkSession, folder: str | DataFrame, k: int = K, max_iter: int = MAX_ITER,
                                seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                                report_path: str | None = None) -> DataFrame:
    """Bisecting K-Means report from seeded starting documents: the same reviews always give the same clusters."""
    _check("B", k, max_iter)
    tok = with_tokens(documents(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    docs, htf = tok.select("review_id"), features.hashed_tf(tok, num_features)
    weights = features.hashed_tf_idf(htf, features.smoothed_idf(htf, tok.count()), num_features)
    rows = weights.select("review_id", F.col("bucket").alias("term"), "weight").persist(StorageLevel.MEMORY_AND_DISK)
    labels = bisecting.bisecting_kmeans(rows, docs, k, max_iter, seed)
    # The report sums an error per document; each cluster's whole error stands with its first.
    first = labels.groupBy("cluster_id").agg(F.min("review_id").alias("review_id"))
    errors = metrics.errors_to_mean(rows, labels).join(first, "cluster_id").select("review_id", F.col("error").alias("sq_dist"))
    assign = labels.join(errors, "review_id", "left").fillna(0.0, ["sq_dist"])
    return library_report(tok, assign, k, "B", report_path)


def kmeans_hashed_distinct_documents_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                                         seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                                         report_path: str | None = None) -> DataFrame:
    """As the K-Means report, counting each distinct token sequence once in sizes, errors, terms."""
    return run_library_report(spark, folder, "K", k, max_iter, seed, num_features, report_path, True)


def kmeans_hashed_assignments_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                                  seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(review_id, tokens, cluster_id, sq_dist) of the hashed K-Means run."""
    hc = hashed_corpus(spark, folder, num_features)
    _, _, assign = fit_and_label(hc, "K", k, max_iter, seed)
    return hc.tokens.join(assign, "review_id").select("review_id", "tokens", "cluster_id", "sq_dist")


def fit_kmeans_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
                   num_features: int = DEFAULT_NUM_FEATURES, model_path: str | None = None) -> DataFrame:
    """Fit hashed TF-IDF K-Means, save the model, return its centres (cluster_id, bucket, weight)."""
    lloyd.check_arguments(k, max_iter)
    hc = hashed_corpus(spark, folder, num_features)
    model = library.fit_kmeans(hc.vectors, k, max_iter, seed)
    save_model(hc, model, model_path or new_run_dir(spark, "kmeans-model"))
    return centres_by_bucket(hc, model, "bucket")[0]


def fit_bisecting_kmeans_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                             seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                             model_path: str | None = None) -> DataFrame:
    """Fit hashed TF-IDF Bisecting K-Means, save the model, return the centres of its whole tree.

    ``(node_id, parent_id, cluster_id, bucket, weight)``, one row per node and
    bucket with a weight; ``cluster_id`` is null for inner nodes.
    """
    lloyd.check_arguments(k, max_iter)
    hc = hashed_corpus(spark, folder, num_features)
    model = library.fit_bisecting_kmeans(hc.vectors, k, max_iter, seed)
    path = model_path or new_run_dir(spark, "bisecting-model")
    save_model(hc, model, path)
    if k == 1:
        root = [F.lit(0).alias("node_id"), F.lit(None).cast("int").alias("parent_id")]
        return centres_by_bucket(hc, model, "bucket")[0].select(*root, "cluster_id", "bucket", "weight")
    tree = library.bisecting_tree(spark, f"{path}/model", hc.dims)
    return tree.select("node_id", "parent_id", "cluster_id", F.inline("centre"))


def bisecting_cluster_tree_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                               seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                               model_path: str | None = None) -> DataFrame:
    """Split tree of Bisecting K-Means: parent, children, size, cost and centre of every node."""
    lloyd.check_arguments(max(k, 2), max_iter)
    hc = hashed_corpus(spark, folder, num_features)
    model = library.fit_bisecting_kmeans(hc.vectors, max(k, 2), max_iter, seed)
    path = model_path or new_run_dir(spark, "bisecting-tree")
    save_model(hc, model, path)
    return library.bisecting_tree(spark, f"{path}/model", hc.dims)


def predict_new_reviews_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                            seed: int = SEED, num_features: int = DEFAULT_NUM_FEATURES,
                            cutoff: str = "2025-01-01", model_dir: str | None = None) -> DataFrame:
    """Train on reviews posted before ``cutoff``, then label the later ones without refitting.

    The IDF and the centres are fitted on the older reviews only and saved in
    the new folder ``model_dir``, from which the later reviews are labelled.
    """
    lloyd.check_arguments(k, max_iter)
    path = model_dir or new_run_dir(spark, "predict-model")
    cut = F.lit(dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc))
    docs = documents(spark, folder, "posted_at")
    hc = hashed_corpus(spark, docs.where(F.col("posted_at") < cut), num_features)
    save_model(hc, library.fit_kmeans(hc.vectors, k, max_iter, seed), path)
    return label_reviews(docs.where(F.col("posted_at") >= cut), path)


def sampled_kmeans_report_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                              seed: int = SEED, fraction: float = 0.2,
                              num_features: int = DEFAULT_NUM_FEATURES,
                              report_path: str | None = None) -> DataFrame:
    """Fit hashed K-Means on a seeded random sample, then label and report on the whole corpus.

    Fitting on a sample bounds the iterative part; labelling all documents
    is a single distributed pass.
    """
    lloyd.check_arguments(k, max_iter)
    hc = hashed_corpus(spark, folder, num_features)
    sample = hc.vectors.sample(withReplacement=False, fraction=fraction, seed=seed)
    model = library.fit_kmeans(sample, k, max_iter, seed)
    centres, n = centres_by_bucket(hc, model)
    assign = lloyd.FixedCentres(hc.rows, hc.tokens.select("review_id"), centres, n).nearest()
    return library_report(hc.tokens, assign, k, "K", report_path)
