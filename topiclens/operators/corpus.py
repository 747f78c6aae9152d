"""Corpus statistics over tokenized documents.

Input is a DataFrame with a document key (default ``review_id``), optional
group columns ``by`` and a ``tokens`` array.  Terms are exact strings: case,
punctuation and Unicode form all matter, and the empty token is a term.
Per-document work stays on the partitions that already hold the document;
corpus-wide counts aggregate partially before they shuffle, so a hot term
costs one row per partition, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from topiclens.session import checkpoint_root


def _keys(by: Sequence[str], doc: str) -> list[str]:
    return [*by, doc]


def item_counts(docs: DataFrame, keys: Sequence[str], items: Column, name: str) -> DataFrame:
    """``(keys..., doc_len, name, n)``: how often each item of an array occurs in it.

    ``docs`` has one row per document.  A document is counted where it lies, so a task
    holds one batch of documents however many its partition has.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row, its distinct items with their counts; the last column holds the items."""
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0)
            items = lists.flatten().dictionary_encode(null_encoding="encode")
            row = np.repeat(np.arange(batch.num_rows), sizes.to_numpy(zero_copy_only=False))
            width = max(1, len(items.dictionary))
            pairs, n = np.unique(row * width + items.indices.to_numpy(zero_copy_only=False), return_counts=True)
            row = pa.array(pairs // width)
            columns = [column.take(row) for column in (*batch.columns[:-1], sizes)]
            yield pa.RecordBatch.from_arrays([*columns, items.dictionary.take(pa.array(pairs % width)), pa.array(n)],
                                             [*batch.schema.names[:-1], "doc_len", "item", "n"])

    rows = docs.select(*keys, items.alias("item"))
    schema = StructType([rows.schema[key] for key in keys]).add("doc_len", IntegerType())
    schema = schema.add("item", rows.schema["item"].dataType.elementType).add("n", LongType())
    return rows.mapInArrow(counted, schema).withColumnRenamed("item", name)


def term_counts(tok: DataFrame, by: Sequence[str] = (), doc: str = "review_id",
                with_length: bool = False) -> DataFrame:
    """``(by..., doc, term, n)``: how often each term occurs in each document."""
    keys = _keys(by, doc)
    return item_counts(tok, keys, F.col("tokens"), "term").select(*keys, "term", "n", *["doc_len"] * with_length)


def word_counts(tok: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., term, n)``: occurrences of each term over the whole corpus."""
    return (tok.select(*by, F.explode("tokens").alias("term"))
            .groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n")))


def document_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., term, df)`` from per-document term counts."""
    return counts.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("df"))


def term_documents(tok: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., term, df)`` straight from tokens, one row per document.

    Documents are counted a batch at a time, so a batch passes on each of its terms once per group.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            group, firsts = np.zeros(batch.num_rows, np.int64), np.zeros(min(1, batch.num_rows), np.int64)
            for column in batch.columns[:-1]:
                codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
                _, firsts, group = np.unique(group * batch.num_rows + codes, return_index=True, return_inverse=True)
            terms = lists.flatten().dictionary_encode()
            row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            width = max(1, len(terms.dictionary))
            row, term = np.divmod(np.unique(row * width + terms.indices.to_numpy()), width)
            pairs, df = np.unique(group.take(row) * width + term, return_counts=True)
            group, term = np.divmod(pairs, width)
            yield pa.RecordBatch.from_arrays(
                [*[column.take(pa.array(firsts.take(group))) for column in batch.columns[:-1]],
                 terms.dictionary.take(pa.array(term)), pa.array(df)], [*batch.schema.names[:-1], "term", "df"])

    rows = tok.select(*by, "tokens")
    schema = StructType([rows.schema[c] for c in by]).add("term", StringType()).add("df", LongType())
    return rows.mapInArrow(counted, schema).groupBy(*by, "term").agg(F.sum("df").alias("df"))


def corpus_size(docs: DataFrame, by: Sequence[str] = (), doc: str = "review_id") -> DataFrame:
    """``(by..., n_docs)``: documents, including those without tokens."""
    return docs.groupBy(*by).agg(F.count(F.col(doc)).alias("n_docs"))


def ordered_ids(df: DataFrame, order: Sequence[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 0, 1, 2, ... in ``order`` (rows must be distinct on ``order``).

    Rows are range-partitioned and sorted within partitions; each
    partition's offset is the count of rows in the partitions before it.
    Only one row per partition reaches the offset window, so nothing but
    partition counts is ever gathered in one place.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = df.columns
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .select(*cols, F.spark_partition_id().alias("_pid"),
                      F.monotonically_increasing_id().alias("_mid"))
              .checkpoint())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
               .select("_pid", "_m0", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off")))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + F.col("_mid") - F.col("_m0")).alias(id_col)))


def vocabulary(terms: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(term, term_id)``: distinct terms numbered from 0 in code-point order."""
    ids = ordered_ids(terms.select("term").distinct(), ["term"], "term_id", partitions)
    return ids.select("term", F.col("term_id").cast("int"))


def sequence_key(tokens_col: str = "tokens") -> F.Column:
    """Exact key of a token sequence without shuffling the tokens themselves.

    Tokens never contain a space, so joining them with spaces is
    reversible once the length is known; the key is the length plus the
    SHA-256 of the joined text.
    """
    t = F.col(tokens_col)
    return F.struct(F.size(t).alias("len"), F.sha2(F.array_join(t, " "), 256).alias("h"))


def distinct_documents(tok: DataFrame, doc: str = "review_id", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., doc, copies)``: one representative (smallest id) per token sequence."""
    return (tok.select(*by, doc, sequence_key().alias("_seq"))
            .groupBy(*by, "_seq").agg(F.min(doc).alias(doc), F.count(F.lit(1)).alias("copies"))
            .select(*by, doc, "copies"))


def text_key(text_col: str = "text") -> F.Column:
    """Exact key of a string: its length plus SHA-256 of its UTF-8 bytes."""
    t = F.col(text_col)
    return F.struct(F.length(t).alias("len"), F.sha2(t, 256).alias("h"))


def duplicate_texts(docs: DataFrame) -> DataFrame:
    """``(first_review_id, copies, businesses, text)`` for texts held by 2+ reviews.

    Grouping shuffles only the 40-byte text key; the text itself is joined
    back for the (usually few) duplicated groups.
    """
    keyed = docs.where(F.col("text").isNotNull()).select("review_id", "business_id", text_key().alias("_k"))
    groups = (keyed.groupBy("_k")
              .agg(F.min("review_id").alias("first_review_id"), F.count(F.lit(1)).alias("copies"),
                   F.countDistinct("business_id").alias("businesses"))
              .where(F.col("copies") >= 2))
    texts = docs.select(F.col("review_id").alias("first_review_id"), "text")
    return groups.join(texts, "first_review_id").select("first_review_id", "copies", "businesses", "text")


def corpus_profile(tok: DataFrame, docs: DataFrame, doc: str = "review_id") -> DataFrame:
    """One row: documents, tokens, terms, (document, term) pairs, empty documents,
    longest document and distinct texts (after CR/LF become spaces).

    ``docs`` must carry the normalized ``text``.  Each figure is its own
    aggregate; the single-row results are combined on a constant key.
    """
    per_doc = tok.agg(F.count(F.col(doc)).alias("n_docs"),
                      F.sum(F.size("tokens")).cast("long").alias("n_tokens"),
                      F.sum(F.when(F.size("tokens") == 0, 1).otherwise(0)).cast("long").alias("n_empty"),
                      F.max(F.size("tokens")).cast("long").alias("max_tokens"))
    terms = document_frequency(term_counts(tok, doc=doc)).agg(
        F.count(F.lit(1)).alias("n_terms"), F.coalesce(F.sum("df"), F.lit(0)).alias("n_pairs"))
    n_texts = (docs.where(F.col("text").isNotNull()).select(text_key().alias("_k")).distinct()
               .agg(F.count(F.lit(1)).alias("n_distinct_texts")))
    one = [d.withColumn("_one", F.lit(1)) for d in (per_doc, terms, n_texts)]
    out = one[0]
    for d in one[1:]:
        out = out.join(d, "_one")
    return out.select("n_docs", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), "n_terms", "n_pairs",
                      F.coalesce("n_empty", F.lit(0)).alias("n_empty"),
                      F.coalesce("max_tokens", F.lit(0)).alias("max_tokens"), "n_distinct_texts")
