"""The pipeline hands whole documents to Python in small batches."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_stages_get_small_batches(spark, tmp_path, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.range(2500).selectExpr("id AS doc_id", "'a' AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def batch_sizes(spark, docs, folder):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("batch sizes", batch_sizes)])
    sizes = [row["n"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(sizes) == 2500
    assert max(sizes) <= 1000
    assert spark.conf.get(name) == before
