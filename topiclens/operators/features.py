"""Bag-of-words features in sparse row form.

Exact features are rows ``(by..., doc, term, weight)``; a term absent from a
document weighs 0 and has no row.  Hashed features use an integer
``bucket`` in place of the term.  Two TF-IDF variants exist on purpose:

* ``tf_idf``: (count / document length) x ln(N / df), no smoothing, no
  length normalisation; a term present in every document weighs 0.
* ``hashed_tf_idf``: raw bucket count x ln((N + 1) / (df + 1)).

Joins with the per-term tables shuffle on the term; adaptive execution
splits a hot term's partition (skew join), and a bucket table whose size is
bounded by the hash width is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.hashing import DEFAULT_NUM_FEATURES, bucket
from topiclens.operators.corpus import corpus_size, document_frequency, item_counts, term_counts, term_documents
from topiclens.session import stored

# A bucket table row is two ints and a double; broadcast it below this size.
BROADCAST_BUCKET_BYTES = 64 << 20


@dataclass
class TermWeights:
    """Features of tokenized documents that are not spelled out as rows.

    A term weighs its count in a document, or with ``shares`` its share of the document, times its factor.
    ``tokens``: (by..., doc, tokens), one row per document; ``factors``: (by..., term, factor) of every term.
    """

    tokens: DataFrame
    factors: DataFrame
    shares: bool

    def rows(self, keys: Sequence[str]) -> DataFrame:
        """``(keys..., term, weight)`` with the keys ``(by..., doc)``."""
        *by, doc = keys
        counts = term_counts(self.tokens, by, doc, with_length=True)
        n = F.col("n") / F.col("doc_len") if self.shares else F.col("n")
        return counts.join(self.factors, [*by, "term"]).select(*keys, "term", (n * F.col("factor")).alias("weight"))


def term_frequency(tok: DataFrame, by: Sequence[str] = (), doc: str = "review_id") -> DataFrame:
    """``(by..., doc, term, tf)`` with tf = n / document length (empty tokens count)."""
    counts = term_counts(tok, by, doc, with_length=True)
    return counts.select(*by, doc, "term", (F.col("n") / F.col("doc_len")).alias("tf"))


def _n_docs_column(tok: DataFrame, by: Sequence[str], doc: str):
    """N per group: a literal for a single corpus, else a small table to join."""
    sizes = corpus_size(tok, by, doc)
    if not by:
        n = sizes.first()["n_docs"]
        return F.lit(n), None
    return F.col("n_docs"), sizes


def tf_idf(tok: DataFrame, by: Sequence[str] = (), doc: str = "review_id", compact: bool = False) -> DataFrame | TermWeights:
    """``(by..., doc, term, weight)``: unsmoothed TF-IDF; every term occurrence kept.

    Counts and document frequencies are stored first.  The corpus is then read
    once, and the join can split a term that most documents hold.
    With ``compact`` the weights come as factors of terms, as K-Means takes them.
    """
    if compact:
        n_col, sizes = _n_docs_column(tok, by, doc)
        df = term_documents(tok, by)
        df = df if sizes is None else df.join(sizes, list(by))
        factors = df.select(*by, "term", F.log(n_col / F.col("df")).alias("factor"))
        return TermWeights(tok, stored(factors, "term-factors"), shares=True)
    counts = stored(term_counts(tok, by, doc, with_length=True), "term-counts")
    df = stored(document_frequency(counts, by), "document-frequency")
    n_col, sizes = _n_docs_column(tok, by, doc)
    j = counts.join(df, [*by, "term"])
    if sizes is not None:
        j = j.join(sizes, list(by))
    weight = (F.col("n") / F.col("doc_len")) * F.log(n_col / F.col("df"))
    return j.select(*by, doc, "term", weight.alias("weight"))


def count_features(tok: DataFrame, by: Sequence[str] = (), doc: str = "review_id",
                   compact: bool = False) -> DataFrame | TermWeights:
    """``(by..., doc, term, weight)`` with raw counts as weights; ``compact`` as for ``tf_idf``."""
    if compact:
        factors = term_documents(tok, by).select(*by, "term", F.lit(1.0).alias("factor"))
        return TermWeights(tok, stored(factors, "term-factors"), shares=False)
    return term_counts(tok, by, doc).select(*by, doc, "term", F.col("n").cast("double").alias("weight"))


def count_vectors(tok: DataFrame, vocab: DataFrame, doc: str = "review_id") -> DataFrame:
    """``(doc, indices, values)``: counts over the sorted vocabulary, sparse.

    Documents without tokens get two empty arrays.
    """
    counts = term_counts(tok, doc=doc).join(vocab, "term")
    entries = (counts.groupBy(doc)
               .agg(F.sort_array(F.collect_list(F.struct(F.col("term_id"), F.col("n").cast("double").alias("n")))).alias("e")))
    return (tok.select(doc).join(entries, doc, "left")
            .select(doc,
                    F.coalesce(F.col("e.term_id"), F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.col("e.n"), F.array().cast("array<double>")).alias("values")))


def hashed_tf(tok: DataFrame, num_features: int = DEFAULT_NUM_FEATURES,
              doc: str = "review_id") -> DataFrame:
    """``(doc, bucket, n)``: raw term counts per hash bucket; collisions add up."""
    buckets = F.transform("tokens", lambda term: bucket(term, num_features))
    return item_counts(tok, [doc], buckets, "bucket").select(doc, "bucket", "n")


def smoothed_idf(htf: DataFrame, n_docs: int | F.Column) -> DataFrame:
    """``(bucket, df, idf)`` with idf = ln((N + 1) / (df + 1)); no minimum df."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return (htf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
            .select("bucket", "df", F.log((n + 1) / (F.col("df") + 1)).alias("idf")))


def hashed_tf_idf(htf: DataFrame, idf: DataFrame, num_features: int = DEFAULT_NUM_FEATURES,
                  doc: str = "review_id") -> DataFrame:
    """``(doc, bucket, weight)`` = n x idf(bucket); zero weights are kept.

    The idf table has at most ``num_features`` rows, so it is broadcast when
    that bound is small enough.
    """
    side = idf.select("bucket", "idf")
    if num_features * 24 <= BROADCAST_BUCKET_BYTES:
        side = F.broadcast(side)
    return htf.join(side, "bucket").select(doc, "bucket", (F.col("n") * F.col("idf")).alias("weight"))


def hash_collisions(terms: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(bucket, n_terms, terms)`` for buckets shared by two or more distinct terms."""
    return (terms.select("term").distinct()
            .select("term", bucket("term", num_features).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).cast("int").alias("n_terms"),
                                   F.sort_array(F.collect_list("term")).alias("terms"))
            .where(F.col("n_terms") >= 2))
