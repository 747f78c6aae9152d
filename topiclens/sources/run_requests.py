"""Validating requested clustering runs before any job starts.

Modes: ``W`` word counts and ``T`` TF-IDF (seeded K-Means, default seed
20181031); ``K`` hashed TF-IDF with K-Means and ``B`` with Bisecting K-Means
(default seed 42, default hash width 2^20).  Modes are matched exactly:
case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEDED_MODES = ("W", "T")
LIBRARY_MODES = ("K", "B")
SEEDED_DEFAULT_SEED = 20181031
LIBRARY_DEFAULT_SEED = 42
DEFAULT_NUM_FEATURES = 1 << 20


def validate_run_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, mode, valid, effective_seed, effective_num_features, problem)``."""
    mode = F.col("mode")
    problems = F.array(
        F.when(mode.isNull(), F.lit("mode is missing"))
        .when(~mode.isin(*(SEEDED_MODES + LIBRARY_MODES)),
              F.concat(F.lit("unknown mode '"), mode, F.lit("'"))),
        F.when(F.col("k").isNull(), F.lit("k is missing"))
        .when(F.col("k") < 1, F.lit("k must be at least 1")),
        F.when(F.col("max_iter").isNull(), F.lit("max_iter is missing"))
        .when(F.col("max_iter") < 1, F.lit("max_iter must be at least 1")),
        F.when(F.col("num_features").isNotNull() & (F.col("num_features") < 1),
               F.lit("num_features must be at least 1")))
    problem = F.concat_ws("; ", problems)
    valid = problem == ""
    seeded = mode.isin(*SEEDED_MODES)
    library = mode.isin(*LIBRARY_MODES)
    default_seed = F.when(seeded, F.lit(SEEDED_DEFAULT_SEED)).when(library, F.lit(LIBRARY_DEFAULT_SEED))
    return requests.select(
        "request_id", "mode", valid.alias("valid"),
        F.when(seeded | library, F.coalesce(F.col("seed").cast("long"), default_seed.cast("long"))).alias("effective_seed"),
        F.when(valid & library, F.coalesce(F.col("num_features").cast("int"), F.lit(DEFAULT_NUM_FEATURES)))
        .alias("effective_num_features"),
        F.when(valid, F.lit(None).cast("string")).otherwise(problem).alias("problem"))
