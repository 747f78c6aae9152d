"""Term statistics that follow edits: document frequencies change by the edited reviews alone.

The counts of a corpus are saved once.  When reviews are edited or deleted, the terms of
their old texts are taken from the document frequencies and those of their new texts
added; texts that did not change are never split into tokens again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.text import tokens
from topiclens.operators.corpus import document_frequency, term_counts
from topiclens.session import checkpoint_root
from topiclens.sources.edits import classify_edits, winning_edits


def save_term_statistics(tok: DataFrame, path: str) -> None:
    """Save documents, their term counts and all document frequencies of ``(review_id, tokens)`` to a new folder."""
    spark = tok.sparkSession
    term_counts(tok, with_length=True).write.parquet(f"{path}/counts")
    document_frequency(spark.read.parquet(f"{path}/counts")).write.parquet(f"{path}/frequencies")
    tok.select("review_id").write.parquet(f"{path}/documents")


def changed_frequencies(frequencies: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``(term, df)`` after documents with the terms ``old`` (doc, term) were replaced by ``new``; terms left by all go."""
    signed = old.select("term", F.lit(-1).alias("change")).unionByName(new.select("term", F.lit(1).alias("change")))
    changes = signed.groupBy("term").agg(F.sum("change").alias("change"))
    df = F.coalesce("df", F.lit(0)) + F.coalesce("change", F.lit(0))
    return frequencies.join(changes, "term", "full").select("term", df.alias("df")).where(F.col("df") > 0)


def tf_idf_after_edits(edits: DataFrame, path: str) -> DataFrame:
    """``(review_id, term, weight)``: unsmoothed TF-IDF of the current texts, from the statistics saved in ``path``.

    The latest valid edit of a review decides, whatever order edits arrive in and however often.
    """
    spark = edits.sparkSession
    checkpoint_root(spark)
    counts, frequencies, documents = (spark.read.parquet(f"{path}/{name}") for name in ("counts", "frequencies", "documents"))
    winners = winning_edits(classify_edits(edits, documents).where(F.col("reason").isNull())).checkpoint()
    edited = winners.select("review_id")
    updated = winners.where("action = 'update'").select("review_id", tokens("text").alias("tokens"))
    new = term_counts(updated, with_length=True)
    df = changed_frequencies(frequencies, counts.join(edited, "review_id", "left_semi"), new)
    n_docs = documents.count() - winners.where("action = 'delete'").count()
    current = counts.join(edited, "review_id", "left_anti").unionByName(new)
    weight = (F.col("n") / F.col("doc_len")) * F.log(F.lit(n_docs) / F.col("df"))
    return current.join(df, "term").select("review_id", "term", weight.alias("weight"))
