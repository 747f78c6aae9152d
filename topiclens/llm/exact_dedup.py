"""Exact deduplication of long texts by content-defined chunk recipes.

Every text is cut into chunks whose ends depend on the text around them, so
equal texts give equal chunks.  A document is then described by its recipe, the
ordered list of its chunks' identifiers, and only recipes are shuffled and
compared: the texts themselves are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import broadcast_if_few
from topiclens.session import checkpoint_root

#: The characters U+0020 and U+0009 to U+000D, which equality of texts ignores.
WHITESPACE = " \t\n\x0b\x0c\r"


def without_whitespace(text: str = "text") -> Column:
    """The text with every character of ``WHITESPACE`` deleted; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITESPACE, "")


def chunks(text: Column, least: int = 1024, most: int = 16384) -> Column:
    """Cut a string after the first punctuation mark from ``least`` characters on, or after ``most``."""
    pattern = rf"(?s).{{{least},{most}}}?(?:\p{{P}}|\z)|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def recipes(docs: DataFrame, least: int = 1024, most: int = 16384) -> DataFrame:
    """``(doc_id, chars, text_sha256, ids, digests)``: each document's ordered chunk identifiers."""
    text = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"),
                       without_whitespace().alias("squeezed"))
    return (text.select("doc_id", "chars", F.sha2("squeezed", 256).alias("text_sha256"),
                        chunks(F.col("squeezed"), least, most).alias("chunks"))
            .select("doc_id", "chars", "text_sha256",
                    F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"),
                    F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests")))


def unverified_ids(recipe: DataFrame) -> DataFrame:
    """``(id)`` of chunk identifiers that stand for more than one chunk, by SHA-256."""
    return (recipe.select(F.explode(F.arrays_zip("ids", "digests")).alias("c"))
            .groupBy(F.col("c.ids").alias("id"))
            .agg(F.min("c.digests").alias("first"), F.max("c.digests").alias("last"))
            .where(F.col("first") != F.col("last")).select("id"))


def duplicate_groups(docs: DataFrame, least: int = 1024, most: int = 16384) -> DataFrame:
    """Group documents whose texts are equal when ``WHITESPACE`` is ignored.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per input row.
    The longest original text of a group stays, then the smallest ``doc_id``.

    Null, empty and blank texts form one group.  Rows that repeat a ``doc_id``
    with an equal text count one by one in ``group_size`` and stay or go
    together.  An empty table gives an empty result.

    Short identifiers are compared when SHA-256 confirms that each stands for
    one chunk only; otherwise the lists of SHA-256 digests are.  Groups are
    summed before the shuffle and stored, so the join that labels their members
    can split a group of any size.
    """
    checkpoint_root(docs.sparkSession)
    recipe = recipes(docs, least, most).checkpoint()
    key = "ids" if unverified_ids(recipe).isEmpty() else "digests"
    recipe = recipe.select("doc_id", "chars", "text_sha256", F.col(key).alias("recipe"))
    groups = (recipe.groupBy("recipe")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("chars"), "doc_id")).alias("first"))
              .where("n > 1")
              .select("recipe", "n", F.col("first.doc_id").alias("first_id"))
              .checkpoint())
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return (recipe.join(groups, "recipe", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``duplicate_groups`` drops; columns are unchanged."""
    dropped = duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(broadcast_if_few(dropped.checkpoint()), F.col("doc_id") == F.col("_dropped"), "left_anti")
