"""Seeded Lloyd K-Means jobs (word counts or unsmoothed TF-IDF) and their reports.

Defaults follow the batch jobs: k=5, max_iter=20, seed 20181031.  Seeds are
the first k distinct texts ordered by MD5 of ``"<seed>:<text>"``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import features as feat
from topiclens.operators import lloyd, metrics, silhouette
from topiclens.plans.inputs import documents, with_tokens
from topiclens.session import checkpoint_root, new_run_dir
from topiclens.sources.report_io import report_document, write_report

K = 5
MAX_ITER = 20
SEED = lloyd.DEFAULT_SEED


@dataclass
class SeededRun:
    result: lloyd.LloydResult
    tokens: DataFrame
    docs: DataFrame
    k: int
    features: feat.TermWeights | None = None


def seeded_inputs(spark: SparkSession, folder: str, k: int, seed: int, weighting: str = "tf_idf",
                  extra: tuple[str, ...] = ()):
    """Tokens, features and seeds of the review corpus."""
    docs = documents(spark, folder, *extra).persist(StorageLevel.MEMORY_AND_DISK)
    tok = with_tokens(docs, *extra)
    if weighting == "tf_idf":
        x = feat.tf_idf(tok, compact=True)
    elif weighting == "counts":
        x = feat.count_features(tok, compact=True)
    else:
        raise ValueError(f"unknown weighting {weighting!r}")
    seeds = lloyd.seed_documents(docs, k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    lloyd.require_seeds(seeds, k)
    return docs, tok, x, seeds


def seeded_kmeans(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
                  weighting: str = "tf_idf", state_dir: str | None = None,
                  pass_budget: int | None = None) -> SeededRun:
    """Run seeded K-Means over the review corpus."""
    lloyd.check_arguments(k, max_iter)
    docs, tok, x, seeds = seeded_inputs(spark, folder, k, seed, weighting)
    result = lloyd.lloyd_kmeans(x, tok.select("review_id"), seeds, k, max_iter,
                                state_dir=state_dir, pass_budget=pass_budget)
    return SeededRun(result, tok, docs, k, x)


# --------------------------------------------------------------------- one pass
def _one_pass_inputs(spark: SparkSession, folder: str, k: int, seed: int):
    docs, tok, x, seeds = seeded_inputs(spark, folder, k, seed)
    return x, tok.select("review_id"), seeds


def seed_centroids_job(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    docs = documents(spark, folder)
    seeds = lloyd.seed_documents(docs, k, seed)
    lloyd.require_seeds(seeds, k)
    return seeds.select("cluster_id", "review_id")


def centroid_distances_job(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    return lloyd.centroid_distances(*_one_pass_inputs(spark, folder, k, seed), k)


def assign_clusters_job(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    return lloyd.assign_clusters(*_one_pass_inputs(spark, folder, k, seed), k)


def update_centroids_job(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    return lloyd.update_centroids(*_one_pass_inputs(spark, folder, k, seed), k)


# ------------------------------------------------------------------- full runs
def lloyd_kmeans_assignments_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return seeded_kmeans(spark, folder, **kw).result.assignments


def lloyd_centroids_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return seeded_kmeans(spark, folder, **kw).result.centroids


def kmeans_convergence_trace_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return seeded_kmeans(spark, folder, **kw).result.trace.orderBy("pass")


def resume_state_dir(spark: SparkSession, folder: str, k: int, max_iter: int, seed: int, weighting: str) -> str:
    """A stable state folder for one parameter set, so reruns resume."""
    import hashlib
    key = hashlib.sha1(f"{folder}|{k}|{max_iter}|{seed}|{weighting}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/topiclens/lloyd-state-{key}"


def corpus_fingerprint(docs: DataFrame) -> str:
    """A short name for the ids and texts of a corpus, whatever their order."""
    h = F.xxhash64("review_id", "text")
    row = docs.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"),
                   F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return f"{row['n']}-{(row['x'] or 0) & (2**64 - 1):x}-{int(row['s'] or 0) & (2**64 - 1):x}"


def lloyd_kmeans_resume_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                            seed: int = SEED, state_dir: str | None = None,
                            pass_budget: int | None = None) -> DataFrame | None:
    """Seeded TF-IDF K-Means that saves every pass and resumes from the last one.

    Centroids, assignment and pass number are written after each pass under
    ``state_dir``, in a folder of its own for each state of the reviews; a later
    call with the same reviews continues from there, never repeating an update.  With ``pass_budget`` the call stops after
    that many passes and returns None.
    """
    state = state_dir or resume_state_dir(spark, folder, k, max_iter, seed, "tf_idf")
    state = f"{state}/{corpus_fingerprint(documents(spark, folder))}"
    run = seeded_kmeans(spark, folder, k, max_iter, seed, state_dir=state, pass_budget=pass_budget)
    return run.result.assignments if run.result.finished else None


def _run_and_stats(spark, folder, **kw):
    run = seeded_kmeans(spark, folder, **kw)
    return run, run.result.assignments


def cluster_sse_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.cluster_sse(a, run.k)


def wssse_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.wssse(a)


def cluster_sizes_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.cluster_sizes(a, run.k)


def error_share_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.error_share(metrics.cluster_sse(a, run.k))


def cumulative_error_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.cumulative_error(metrics.cluster_sse(a, run.k))


def top_terms_by_weight_job(spark: SparkSession, folder: str, n: int = 10, **kw) -> DataFrame:
    return metrics.top_terms_by_weight(seeded_kmeans(spark, folder, **kw).result.centroids, n)


def top_terms_by_frequency_job(spark: SparkSession, folder: str, n: int = 10, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.top_terms_by_frequency(run.tokens, a, n)


def cluster_members_job(spark: SparkSession, folder: str, cluster_id: int = 1, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.cluster_members(a, cluster_id)


def cluster_exemplars_job(spark: SparkSession, folder: str, n: int = 3, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    ranked = metrics.ranked_members(a, n, nearest=True)
    return ranked.join(run.docs.select("review_id", "text"), "review_id").select(
        "cluster_id", "rank", "review_id", "sq_dist", "text")


def cluster_outliers_job(spark: SparkSession, folder: str, n: int = 5, **kw) -> DataFrame:
    run, a = _run_and_stats(spark, folder, **kw)
    return metrics.ranked_members(a, n, nearest=False)


def cluster_silhouette_job(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """How well the clusters are separated: the mean silhouette of each cluster and of all documents."""
    run, a = _run_and_stats(spark, folder, **kw)
    return silhouette.cluster_silhouette(run.features, a, run.k)


# ---------------------------------------------------------------------- reports
def seeded_report(run: SeededRun, report_path: str | None = None) -> DataFrame:
    """Per-cluster rows of the seeded report; also writes the JSON report."""
    r = run.result
    summary = metrics.cluster_summary(r.assignments, metrics.top_terms_by_weight(r.centroids, 10), run.k,
                                      with_share=True)
    path = report_path or new_run_dir(run.tokens.sparkSession, "report")
    write_report(report_document(summary, "K-Means"), path)
    return summary


def kmeans_word_count_report_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                                 seed: int = SEED, report_path: str | None = None) -> DataFrame:
    """Seeded K-Means on raw word counts: size, error, error share and top centroid terms."""
    return seeded_report(seeded_kmeans(spark, folder, k, max_iter, seed, "counts"), report_path)


def kmeans_tf_idf_report_job(spark: SparkSession, folder: str, k: int = K, max_iter: int = MAX_ITER,
                             seed: int = SEED, report_path: str | None = None) -> DataFrame:
    """Seeded K-Means on unsmoothed TF-IDF: size, error, error share and top centroid terms."""
    return seeded_report(seeded_kmeans(spark, folder, k, max_iter, seed, "tf_idf"), report_path)
