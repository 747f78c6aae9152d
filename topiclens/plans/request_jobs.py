"""Running the clustering runs that analysts ask for, each with the job its mode names."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topiclens.operators import features, lloyd, metrics
from topiclens.operators.corpus import ordered_ids
from topiclens.plans import library_jobs, seeded_jobs
from topiclens.plans.inputs import documents, with_tokens
from topiclens.session import new_run_dir
from topiclens.sources.exports import read_export_lines
from topiclens.sources.report_io import REPORT_SCHEMA, report_document, write_report
from topiclens.sources.run_requests import LIBRARY_MODES, SEEDED_MODES, validate_run_requests
from topiclens.sources.tables import read_table

#: Centroids of all runs that go through one loop; more requests take another.
MOST_SLOTS = 200


def run_request(requests: DataFrame, request_id: int, source: str | DataFrame,
                report_path: str | None = None) -> DataFrame:
    """The report of one request over ``source``, a folder of tables or a ``(review_id, text)`` table.

    Modes ``W`` and ``T`` run seeded K-Means on word counts and TF-IDF, ``K``
    and ``B`` K-Means and Bisecting K-Means on hashed TF-IDF.  An invalid or
    unknown request raises ``ValueError`` with the reason before any clustering.
    """
    chosen = requests.where(F.col("request_id") == request_id)
    run = validate_run_requests(chosen).join(chosen.select("request_id", "k", "max_iter"), "request_id").first()
    if run is None:
        raise ValueError(f"no request {request_id}")
    if not run["valid"]:
        raise ValueError(f"request {request_id} refused: {run['problem']}")
    spark, mode = requests.sparkSession, run["mode"]
    common = (spark, source, run["k"], run["max_iter"], run["effective_seed"])
    if mode == "W":
        return seeded_jobs.kmeans_word_count_report_job(*common, report_path=report_path)
    if mode == "T":
        return seeded_jobs.kmeans_tf_idf_report_job(*common, report_path=report_path)
    if mode == "K":
        return library_jobs.kmeans_hashed_report_job(*common, run["effective_num_features"], report_path)
    return library_jobs.bisecting_kmeans_hashed_report_job(*common, run["effective_num_features"], report_path)


def starting_documents(docs: DataFrame, runs: Sequence[Row]) -> DataFrame:
    """``(request_id, cluster_id, review_id)``: the seed documents of seeded runs; requests with one seed share the draw."""
    wanted = docs.sparkSession.createDataFrame([(run["request_id"], run["k"], run["effective_seed"]) for run in runs],
                                               "request_id long, k int, seed long")
    seeds = F.array(*[F.lit(seed).cast("long") for seed in sorted({run["effective_seed"] for run in runs})])
    drawn = docs.select("review_id", "text", F.explode(seeds).alias("seed"))
    starts = lloyd.seed_documents(drawn, max(run["k"] for run in runs), F.col("seed"), by=("seed",))
    return starts.join(F.broadcast(wanted), "seed").where("cluster_id <= k").select("request_id", "cluster_id", "review_id")


def _loops(runs: Sequence[Row]) -> Iterator[list[Row]]:
    """Runs in turn, as many together as have ``MOST_SLOTS`` centroids; a larger run comes alone."""
    together: list[Row] = []
    for run in runs:
        if together and sum(r["k"] for r in together) + run["k"] > MOST_SLOTS:
            yield together
            together = []
        together.append(run)
    if together:
        yield together


def _seeded_reports(docs: DataFrame, starts: DataFrame, runs: Sequence[Row], reports: str) -> None:
    """Write the reports of seeded runs of one mode, which share their features and passes."""
    spark, tok = docs.sparkSession, with_tokens(docs)
    x = features.tf_idf(tok, compact=True) if runs[0]["mode"] == "T" else features.count_features(tok, compact=True)
    for together in _loops(runs):
        numbers = spark.createDataFrame([(run["request_id"], i, run["k"]) for i, run in enumerate(together)],
                                        "request_id long, run int, k int")
        sweep = lloyd.SweepKMeans(x, tok.select("review_id"), starts.join(F.broadcast(numbers), "request_id"),
                                  [run["k"] for run in together], [run["max_iter"] for run in together])
        labels, centroids = sweep.run_all()
        summary = metrics.cluster_summary(labels, metrics.top_terms_by_weight(centroids, 10, by=["run"]),
                                          max(run["k"] for run in together), by=["run"])
        summary = summary.join(F.broadcast(numbers), "run").where("cluster_id <= k").persist(StorageLevel.MEMORY_AND_DISK)
        for run in together:
            own = summary.where(F.col("request_id") == run["request_id"])
            write_report(report_document(own, "K-Means"), f"{reports}/request_id={run['request_id']}")
        summary.unpersist()


def _hashed_reports(docs: DataFrame, runs: Sequence[Row], reports: str) -> None:
    """Write the reports of K-Means and Bisecting K-Means runs of one hash width, which share their vectors."""
    corpus = library_jobs.hashed_corpus(docs.sparkSession, docs, runs[0]["effective_num_features"])
    for run in runs:
        _, _, labels = library_jobs.fit_and_label(corpus, run["mode"], run["k"], run["max_iter"], run["effective_seed"])
        library_jobs.library_report(corpus.tokens, labels, run["k"], run["mode"], f"{reports}/request_id={run['request_id']}")
    for stored in (corpus.tokens, corpus.vectors, corpus.dims):
        stored.unpersist()


def run_requests(requests: DataFrame, source: str | DataFrame, folder: str | None = None) -> DataFrame:
    """Run every valid request over ``source`` and return ``(request_id, cluster_id, mode, size, error, wssse, terms)``.

    ``requests`` has a unique ``request_id``; ``source`` is as for ``run_request``, and each run ends as it
    would alone.  One JSON report per run is written under ``reports`` in the new folder ``folder``.  Refused requests have no
    rows; ``refused`` beside it lists them with the reason, before any clustering starts.  Refused are invalid
    requests, and those of modes ``W`` and ``T`` for more clusters than there are distinct texts.
    """
    spark = requests.sparkSession
    folder = folder or new_run_dir(spark, "requests")
    asked = (validate_run_requests(requests).join(requests.select("request_id", "k", "max_iter"), "request_id")
             .orderBy("request_id").collect())
    refused = {run["request_id"]: run["problem"] for run in asked if not run["valid"]}
    docs = documents(spark, source).persist(StorageLevel.MEMORY_AND_DISK)
    seeded = [run for run in asked if run["valid"] and run["mode"] in SEEDED_MODES]
    if seeded:
        starts = starting_documents(docs, seeded).persist(StorageLevel.MEMORY_AND_DISK)
        found = dict(starts.groupBy("request_id").count().collect())
        refused |= {run["request_id"]: f"k={run['k']} needs as many distinct texts; there are {found.get(run['request_id'], 0)}"
                    for run in seeded if found.get(run["request_id"], 0) < run["k"]}
    spark.createDataFrame(list(refused.items()), "request_id long, problem string").coalesce(1).write.json(f"{folder}/refused")

    accepted = [run for run in asked if run["request_id"] not in refused]
    if not accepted:
        return spark.createDataFrame([], "request_id long, cluster_id int, mode string, size long, error double, wssse double, "
                                         "terms array<string>")
    for mode in SEEDED_MODES:
        runs = [run for run in accepted if run["mode"] == mode]
        if runs:
            _seeded_reports(docs, starts, runs, f"{folder}/reports")
    hashed = sorted((run for run in accepted if run["mode"] in LIBRARY_MODES), key=lambda run: run["effective_num_features"])
    for _, runs in groupby(hashed, lambda run: run["effective_num_features"]):
        _hashed_reports(docs, list(runs), f"{folder}/reports")
    docs.unpersist()

    modes = spark.createDataFrame([(run["request_id"], run["mode"]) for run in accepted], "request_id long, mode string")
    written = spark.read.schema(f"{REPORT_SCHEMA}, request_id long").json(f"{folder}/reports")
    return (written.select("request_id", F.col("WSSSE").cast("double").alias("wssse"), F.inline("clusters"))
            .join(F.broadcast(modes), "request_id")
            .select("request_id", F.col("id").alias("cluster_id"), "mode", "size", "error", "wssse", "terms"))


def run_cluster_requests_job(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """Every valid clustering request, run over the lines of the uploaded text files."""
    lines = read_export_lines(read_table(spark, folder, "review_exports"))
    return run_requests(read_table(spark, folder, "run_requests"), ordered_ids(lines, ["export_id", "line_no"], "review_id"),
                        reports)
