"""Tokenizer, line splitting, hashing and feature weights on small hand-made inputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from topiclens.functions.text import split_lines, tokens
from topiclens.operators import corpus, features

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    (None, []),
    ("a\r\nb\nc", ["a", "", "b", "c"]),
]


def test_tokens_follow_single_space_split(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, text string")
    got = {r["i"]: list(r["t"]) for r in df.select("i", tokens("text").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, (TOKEN_CASES[i], got[i])


def test_split_lines_mixed_endings(spark):
    cases = [("a\r\nb\rc\n\nd\n", ["a", "b", "c", "", "d"]), ("a", ["a"]), ("", []), ("a\n\n", ["a", ""]),
             ("\n", [""]), ("x\ry", ["x", "y"])]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "i int, body string")
    got = {r["i"]: list(r["l"]) for r in df.select("i", split_lines("body").alias("l")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


def two_topics(spark, extra=()):
    rows = [(0, "pizza pizza good food"), (1, "pizza good food food"), (2, "car car good tire"),
            (3, "car good tire wash"), *extra]
    docs = spark.createDataFrame(rows, "review_id long, text string")
    return docs, docs.select("review_id", tokens("text").alias("tokens"))


def test_vocabulary_and_document_frequency(spark):
    _, tok = two_topics(spark)
    vocab = corpus.vocabulary(tok.select(F.explode("tokens").alias("term")), partitions=3)
    assert [(r["term"], r["term_id"]) for r in vocab.orderBy("term_id").collect()] == [
        ("car", 0), ("food", 1), ("good", 2), ("pizza", 3), ("tire", 4), ("wash", 5)]
    df = {r["term"]: r["df"] for r in corpus.document_frequency(corpus.term_counts(tok)).collect()}
    assert df == {"car": 2, "food": 2, "good": 4, "pizza": 2, "tire": 2, "wash": 1}


def test_tf_and_tf_idf_weights(spark):
    _, tok = two_topics(spark)
    tf = {(r["review_id"], r["term"]): r["tf"] for r in features.term_frequency(tok).collect()}
    assert tf[(0, "pizza")] == 0.5
    w = {(r["review_id"], r["term"]): r["weight"] for r in features.tf_idf(tok).collect()}
    assert math.isclose(w[(0, "pizza")], 0.346574, abs_tol=1e-6)
    assert w[(0, "good")] == 0.0
    htf = features.hashed_tf(tok, 1 << 20)
    idf = features.smoothed_idf(htf, 4)
    hw = {(r["review_id"], r["bucket"]): r["weight"] for r in features.hashed_tf_idf(htf, idf, 1 << 20).collect()}
    assert math.isclose(hw[(0, 814255)], 1.021651, abs_tol=1e-6)


def test_hashed_counts_collide_with_four_buckets(spark):
    _, tok = two_topics(spark)
    got = {r["bucket"]: r["n"] for r in features.hashed_tf(tok, 4).where("review_id = 3").collect()}
    assert got == {0: 3, 1: 1}


def test_count_vectors_are_sorted_and_sparse(spark):
    _, tok = two_topics(spark, extra=[(4, "   ")])
    tok = tok.union(spark.createDataFrame([(5, None)], "review_id long, text string")
                    .select("review_id", tokens("text").alias("tokens")))
    vocab = corpus.vocabulary(tok.select(F.explode("tokens").alias("term")))
    got = {r["review_id"]: (list(r["indices"]), list(r["values"])) for r in
           features.count_vectors(tok, vocab).collect()}
    assert got[0] == ([1, 2, 3], [1.0, 1.0, 2.0])
    assert got[4] == ([], []) and got[5] == ([], [])


def test_distinct_documents_and_hash_collisions(spark):
    _, tok = two_topics(spark, extra=[(4, "pizza pizza good food "), (5, "pizza pizza good\nfood")])
    got = {r["review_id"]: r["copies"] for r in corpus.distinct_documents(tok).collect()}
    assert got == {0: 3, 1: 1, 2: 1, 3: 1}
    coll = features.hash_collisions(tok.select(F.explode("tokens").alias("term")), 4).collect()
    by_bucket = {r["bucket"]: list(r["terms"]) for r in coll}
    assert by_bucket[0] == ["car", "good", "wash"] and by_bucket[1] == ["food", "tire"]


def test_terms_are_counted_where_their_document_lies(spark):
    """No table of all (document, term) pairs of a partition is kept, and rare shapes of texts count alike."""
    # Made-up texts, the last two without any tokens.
    rows = [(1, "b a  b"), (2, ""), (3, "a"), (4, "   "), (5, None)]
    tok = spark.createDataFrame(rows, "review_id long, text string").select("review_id", tokens("text").alias("tokens"))
    counts = corpus.term_counts(tok, with_length=True)
    assert {tuple(r) for r in counts.collect()} == {(1, "a", 1, 4), (1, "b", 2, 4), (1, "", 1, 4), (2, "", 1, 1), (3, "a", 1, 1)}
    for counted in (counts, features.hashed_tf(tok)):
        assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()
