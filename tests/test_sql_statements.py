"""Jobs at sf0.01 compared with the DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from topiclens.plans import corpus_jobs, feature_jobs, sql_statements, seeded_jobs
from tests.helpers import assert_same, duck

CASES = [
    ("tokenize_reviews", corpus_jobs.tokenize_reviews_job, sql_statements.TOKENIZE_REVIEWS_SQL, ["review_id"]),
    ("word_counts", corpus_jobs.word_counts_job, sql_statements.WORD_COUNTS_SQL, ["term"]),
    ("term_counts", corpus_jobs.term_counts_job, sql_statements.TERM_COUNTS_SQL, ["review_id", "term"]),
    ("document_frequency", corpus_jobs.document_frequency_job, sql_statements.DOCUMENT_FREQUENCY_SQL, ["term"]),
    ("corpus_size", corpus_jobs.corpus_size_job, sql_statements.CORPUS_SIZE_SQL, []),
    ("vocabulary", corpus_jobs.vocabulary_job, sql_statements.VOCABULARY_SQL, ["term"]),
    ("term_frequency", feature_jobs.term_frequency_job, sql_statements.TERM_FREQUENCY_SQL, ["review_id", "term"]),
    ("tf_idf", feature_jobs.tf_idf_job, sql_statements.TF_IDF_SQL, ["review_id", "term"]),
    ("corpus_profile", corpus_jobs.corpus_profile_job, sql_statements.CORPUS_PROFILE_SQL, []),
    ("distinct_documents", corpus_jobs.distinct_documents_job, sql_statements.DISTINCT_DOCUMENTS_SQL, ["review_id"]),
    ("duplicate_text_report", corpus_jobs.duplicate_text_report_job, sql_statements.DUPLICATE_TEXT_REPORT_SQL,
     ["first_review_id"]),
    ("business_top_terms", corpus_jobs.business_top_terms_job, sql_statements.BUSINESS_TOP_TERMS_SQL,
     ["business_id", "rank"]),
    ("business_distinctive_terms", corpus_jobs.business_distinctive_terms_job,
     sql_statements.BUSINESS_DISTINCTIVE_TERMS_SQL, ["business_id", "rank"]),
    ("monthly_term_counts", corpus_jobs.monthly_term_counts_job, sql_statements.MONTHLY_TERM_COUNTS_SQL,
     ["month", "term"]),
    ("read_export_lines", corpus_jobs.read_export_lines_job, sql_statements.READ_EXPORT_LINES_SQL,
     ["export_id", "line_no"]),
    ("load_reviews_corpus", corpus_jobs.load_reviews_corpus_job, sql_statements.LOAD_REVIEWS_CORPUS_SQL,
     ["review_id"]),
    ("apply_review_edits", corpus_jobs.apply_review_edits_job, sql_statements.APPLY_REVIEW_EDITS_SQL,
     ["review_id"]),
    ("seed_centroids", seeded_jobs.seed_centroids_job, sql_statements.SEED_CENTROIDS_SQL, ["cluster_id"]),
    ("tf_idf_after_edits", feature_jobs.tf_idf_after_edits_job, sql_statements.TF_IDF_AFTER_EDITS_SQL,
     ["review_id", "term"]),
]


@pytest.mark.parametrize("sf", ["sf0.01"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, sf, name, job, sql, keys):
    folder = f"{data_dir}/{sf}"
    expected = duck(folder).sql(sql).df()
    assert_same(job(spark, folder), expected, keys)


def test_validate_run_requests(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = corpus_jobs.validate_run_requests_job(spark, folder)
    expected = duck(folder).sql(sql_statements.VALIDATE_RUN_REQUESTS_SQL).df()
    assert_same(got.drop("problem"), expected, ["request_id"])
    problems = {r["request_id"]: (r["valid"], r["problem"]) for r in got.collect()}
    assert all((p is None) == v and (v or p) for v, p in problems.values())
