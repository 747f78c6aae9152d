"""Approximate corpus statistics with bounded memory.

* distinct counts use HyperLogLog sketches merged map-side, so a business
  with a tenth of all reviews costs one sketch per partition; those per group
  grow with their content, so the many small groups shuffle little;
* length quantiles use Greenwald-Khanna summaries (``percentile_approx``);
* heavy terms are counted exactly: partial counts per partition keep the
  shuffle small, so nominating candidates first would cost more;
* document frequency uses a count-min sketch built from SQL: each distinct
  (document, term) pair adds one to ``depth`` hashed cells; a term's estimate
  is the minimum over its cells and never falls below its true df.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CMS_WIDTH = 1 << 21
CMS_DEPTH = 5


def approx_vocabulary_size(tok: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``(n_terms_est)``: HyperLogLog++ estimate of distinct terms."""
    return (tok.select(F.explode("tokens").alias("term"))
            .agg(F.approx_count_distinct("term", rsd).cast("long").alias("n_terms_est")))


def approx_distinct_terms(tok: DataFrame, by: str, log2_slots: int = 14) -> DataFrame:
    """``(by, n_terms_est)`` per group; groups whose documents have no tokens get 0."""
    return (tok.select(by, F.explode_outer("tokens").alias("term"))
            .groupBy(by).agg(F.hll_sketch_estimate(F.hll_sketch_agg("term", log2_slots)).alias("n_terms_est")))


def approx_length_quantiles(tok: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """``(q, tokens_est)``: rank error at most N / accuracy."""
    est = tok.select(F.size("tokens").alias("len")).agg(
        F.percentile_approx("len", list(qs), accuracy).alias("p"))
    return est.select(F.posexplode("p").alias("i", "tokens_est")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("tokens_est").cast("int"))


def heavy_terms(tok: DataFrame, phi: float = 0.001) -> DataFrame:
    """``(term, n_est)`` for every term holding at least ``phi`` of all tokens; the counts are exact."""
    total = tok.agg(F.sum(F.size("tokens"))).first()[0] or 0
    return (tok.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_est"))
            .where(F.col("n_est") >= F.lit(phi * total)))


def _cells(term: F.Column, width: int, depth: int) -> F.Column:
    return F.array(*[F.struct(F.lit(i).alias("row"),
                              F.pmod(F.xxhash64(F.lit(i), term), F.lit(width)).alias("col"))
                     for i in range(depth)])


def approx_document_frequency(counts: DataFrame, width: int = CMS_WIDTH, depth: int = CMS_DEPTH) -> DataFrame:
    """``(term, df_est)`` from a width x depth count-min sketch over distinct (doc, term) pairs."""
    sketch = (counts.select(F.explode(_cells(F.col("term"), width, depth)).alias("c"))
              .groupBy("c.row", "c.col").agg(F.count(F.lit(1)).alias("n")))
    terms = counts.select("term").distinct()
    probes = terms.select("term", F.explode(_cells(F.col("term"), width, depth)).alias("c")).select(
        "term", "c.row", "c.col")
    return (probes.join(sketch, ["row", "col"]).groupBy("term").agg(F.min("n").alias("df_est")))
