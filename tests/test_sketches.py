"""Approximate statistics against exact counts at sf0.01."""

from __future__ import annotations

from pyspark.sql import functions as F

from topiclens.operators import corpus
from topiclens.plans import sketch_jobs
from topiclens.plans.inputs import review_tokens


def test_sketches_stay_within_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tok = review_tokens(spark, folder, "business_id").cache()
    words = corpus.word_counts(tok).cache()
    n_terms = words.count()
    est = sketch_jobs.approx_vocabulary_size_job(spark, folder).first()["n_terms_est"]
    assert abs(est - n_terms) <= 0.02 * n_terms

    total = words.agg(F.sum("n")).first()[0]
    heavy = {r["term"]: r["n_est"] for r in sketch_jobs.approx_heavy_terms_job(spark, folder).collect()}
    exact = {r["term"]: r["n"] for r in words.collect()}
    assert {t for t, n in exact.items() if n >= 0.001 * total} <= set(heavy)
    assert all(exact[t] >= 0.0005 * total and abs(heavy[t] - exact[t]) <= 0.0005 * total for t in heavy)

    n_docs = tok.count()
    lengths = sorted(r["l"] for r in tok.select(F.size("tokens").alias("l")).collect())
    for r in sketch_jobs.approx_review_length_quantiles_job(spark, folder).collect():
        lo = sum(1 for x in lengths if x < r["tokens_est"])
        hi = sum(1 for x in lengths if x <= r["tokens_est"])
        target = r["q"] * n_docs
        assert lo - 0.001 * n_docs <= target <= hi + 0.001 * n_docs, r

    per_b = {r["business_id"]: r["n_terms_est"] for r in
             sketch_jobs.approx_distinct_terms_per_business_job(spark, folder).collect()}
    exact_b = {r["business_id"]: r["n"] for r in
               tok.select("business_id", F.explode_outer("tokens").alias("t")).groupBy("business_id")
               .agg(F.countDistinct("t").alias("n")).collect()}
    assert set(per_b) == set(exact_b)
    for b, n in exact_b.items():
        assert abs(per_b[b] - n) <= (0.05 * n if n >= 1000 else 50), (b, n, per_b[b])

    df_exact = {r["term"]: r["df"] for r in corpus.document_frequency(corpus.term_counts(tok)).collect()}
    df_est = {r["term"]: r["df_est"] for r in sketch_jobs.approx_document_frequency_job(spark, folder).collect()}
    assert set(df_est) == set(df_exact)
    assert all(df_est[t] >= df_exact[t] for t in df_exact)
    close = sum(1 for t in df_exact if df_est[t] - df_exact[t] <= 0.0001 * n_docs)
    assert close >= 0.99 * len(df_exact)
