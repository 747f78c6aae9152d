"""TF-IDF kept current under edits; all reviews and edits here are made up for the tests."""

from __future__ import annotations

import math

from tests.test_relabelling import edits
from topiclens.functions.text import tokens
from topiclens.operators import features, term_statistics


def weights(df):
    return {(r["review_id"], r["term"]): r["weight"] for r in df.collect()}


def test_signed_counts_equal_a_full_rebuild(spark, tmp_path):
    texts = {1: "pizza good pizza", 2: "pizza bad", 3: "only here", 4: None, 5: "good  car", 6: "car"}
    changes = [(1, 1, "update", "car new", 5), (2, 1, "update", "older text", 1), (3, 3, "delete", None, 1),
               (4, 4, "update", "pizza at last", 1), (5, 2, "update", None, 9), (6, 77, "delete", None, 1),
               (7, 6, "delete", None, 1), (8, 6, "update", "car", 2), (1, 1, "update", "car new", 5)]
    after = {1: "car new", 2: "pizza bad", 4: "pizza at last", 5: "good  car", 6: "car"}

    def tok(reviews):
        df = spark.createDataFrame(list(reviews.items()), "review_id long, text string")
        return df.select("review_id", tokens("text").alias("tokens"))

    path = str(tmp_path / "statistics")
    term_statistics.save_term_statistics(tok(texts), path)
    want = weights(features.tf_idf(tok(after)))
    for order in (changes, changes[::-1]):
        got = weights(term_statistics.tf_idf_after_edits(edits(spark, order), path))
        assert got.keys() == want.keys() and all(math.isclose(got[key], want[key], abs_tol=1e-12) for key in want)
    unchanged = weights(term_statistics.tf_idf_after_edits(edits(spark, []), path))
    assert unchanged == weights(features.tf_idf(tok(texts)))
