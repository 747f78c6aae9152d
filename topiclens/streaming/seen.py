"""The record of keys that a stream has seen, kept in a table and compacted as it grows.

Every batch writes its new keys to ``epoch=<id>``.  Compaction writes the keys of
all batches to a few files in a new folder and then appends one row to
``compacted`` that names the folder and its last batch.  That row is the switch:
until it is there readers use the old files, and from then on only the new folder
and later batches, so a stop at any step loses no key.  Replaced files are never
read again and stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topiclens.streaming.common import read_epochs, write_epoch

#: Keys per file of a compacted record.
ROWS_PER_FILE = 5_000_000


def _latest(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """The folder of the newest compacted record and the last batch in it."""
    try:
        switches = spark.read.schema("name string, last_epoch long").parquet(f"{root}/compacted")
        row = switches.orderBy(F.desc("last_epoch"), "name").first()
    except AnalysisException:
        row = None
    return (row["name"], row["last_epoch"]) if row else (None, -1)


def seen_before(spark: SparkSession, root: str, schema: str, epoch: int) -> DataFrame | None:
    """Keys of the batches before ``epoch``, with the columns of ``schema`` and their ``epoch``."""
    name, last = _latest(spark, root)
    reader = spark.read.schema(f"{schema}, epoch long")
    parts = [reader.parquet(f"{root}/files/{name}").where(F.col("epoch") < epoch)] if name else []
    later = [f"{root}/epoch={i}" for i in range(last + 1, epoch)]
    if later:
        parts.append(reader.option("basePath", root).parquet(*later))
    return reduce(DataFrame.unionByName, parts) if parts else None


def all_seen(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """The whole record: one row per key, with the columns of ``schema`` and its ``epoch``; None before the first batch."""
    name, last = _latest(spark, root)
    later = read_epochs(spark, root, schema)
    parts = [] if later is None else [later.where(F.col("epoch") > last)]
    if name:
        parts.append(spark.read.schema(f"{schema}, epoch long").parquet(f"{root}/files/{name}"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def compact_seen(spark: SparkSession, root: str, schema: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the files of all batches so far by few; without new batches nothing changes.

    Call it between batches or while the stream is stopped.  Each key keeps its batch, so a batch that is
    replayed afterwards still finds its own keys new.
    """
    record = all_seen(spark, root, schema)
    size = record.agg(F.count(F.lit(1)).alias("rows"), F.max("epoch").alias("last")).first() if record is not None else None
    if not size or not size["rows"] or size["last"] <= _latest(spark, root)[1]:
        return
    name = uuid.uuid4().hex
    record.repartition(-(-size["rows"] // rows_per_file)).write.parquet(f"{root}/files/{name}")
    switch = spark.createDataFrame([(name, size["last"])], "name string, last_epoch long")
    switch.coalesce(1).write.mode("append").parquet(f"{root}/compacted")


def first_arrivals(batch: DataFrame, epoch: int, root: str, key: str, order: str) -> DataFrame:
    """Rows of keys never seen in an earlier batch: the earliest copy (by ``order``) per key.

    Used where it matters which copy of a key is kept.  Keys and their ``order`` are recorded
    under ``root``; a replayed batch only looks at earlier batches, so it selects the same rows again.
    The result is persisted; call ``unpersist`` when the batch is done.
    """
    schema = ", ".join(f"{c} {batch.schema[c].dataType.simpleString()}" for c in (key, order))
    first = (batch.groupBy(key).agg(F.min(F.struct(order, *[c for c in batch.columns if c not in (key, order)])).alias("_f"))
             .select(key, "_f.*"))
    seen = seen_before(batch.sparkSession, root, schema, epoch)
    if seen is not None:
        first = first.join(seen.select(key), key, "left_anti")
    new = first.persist(StorageLevel.MEMORY_AND_DISK)
    write_epoch(new.select(key, order), root, epoch)
    return new
