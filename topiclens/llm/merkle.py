"""Merkle manifest of a table of documents, with a proof for every document.

Every document is a leaf: the SHA-256 digest of its columns.  Within a section
(by default a language) runs of eight neighbours are hashed together, level by
level, up to one subroot; the subroots are hashed together in the same way up to
the root.  A document's proof lists the digests of its siblings on the way to the
root, so one document can be checked against the root without the others.

Proofs are found by pointer jumping.  Each node first knows its parent and the
siblings beside it.  Joining the table of nodes with itself doubles the distance
of every node's ancestor and appends the siblings on the way; after a number of
joins that grows with the logarithm of the tree's height all nodes reach the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import broadcast_if_few
from topiclens.operators.corpus import ordered_ids
from topiclens.session import checkpoint_root

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Name of the tree over the subroots; section names are empty or start with "=".
TOP = "*"
#: Bytes of proofs that every task can hold.
BROADCAST_BYTES = 64 << 20
_NODE = ["id", "tree", "level", "pos", "width", "hash", "subroot"]


def row_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """SHA-256 of the columns: ``-`` for null, else the value after its number of UTF-8 bytes and a colon."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[field(name) for name in columns]), 256)


def leaves(docs: DataFrame, columns: Sequence[str] = COLUMNS, section: str = "lang") -> DataFrame:
    """``(section, doc_id, leaf)``; a null section sorts first, the others by their bytes."""
    name = F.coalesce(F.concat(F.lit("="), F.col(section).cast("string")), F.lit(""))
    return docs.select(name.alias("section"), "doc_id", row_digest(columns).alias("leaf"))


def _segment(hashes: Column, at: Column, fanout: int) -> Column:
    """The joined digests left and right of place ``at`` (from 0) in a run."""
    return F.struct(F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(hashes, at + 2, F.lit(fanout)), "").alias("after"))


def _levels(width: int, fanout: int) -> int:
    levels = 0
    while width > 1:
        width, levels = -(-width // fanout), levels + 1
    return levels


def _climb(nodes: DataFrame, levels: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Links from every node to its parent, and the topmost node of each tree."""
    links, tops = [], nodes.where("width = 1")
    for _ in range(levels):
        runs = (nodes.where("width > 1")
                .groupBy("tree", (F.col("level") + 1).alias("level"), F.expr(f"pos div {fanout}").alias("pos"),
                         F.expr(f"(width + {fanout - 1}) div {fanout}").alias("width"))
                .agg(F.sort_array(F.collect_list(F.struct("pos", "id", "level", "hash", "subroot"))).alias("run"))
                .withColumn("id", F.struct("tree", "level", "pos")).checkpoint())
        links.append(runs.select(F.col("id").alias("ancestor"), "run", F.posexplode("run").alias("at", "node"))
                     .select("node.id", "node.level", "ancestor", "node.subroot",
                             F.array(_segment(F.col("run.hash"), F.col("at"), fanout)).alias("path")))
        nodes = runs.select("id", "tree", "level", "pos", "width",
                            F.sha2(F.array_join("run.hash", ""), 256).alias("hash"),
                            F.lit(None).cast("string").alias("subroot"))
        tops = tops.unionByName(nodes.where("width = 1"))
    return links, tops


def _paths_to_root(links: DataFrame, height: int, fanout: int) -> DataFrame:
    """Double the distance to every node's ancestor until it is the root; ``path`` gathers the siblings.

    Few nodes are ancestors at a large distance, and an ancestor that many
    nodes share has a large distance; so either the ancestors are few enough to
    be broadcast, or none of them is a hot key.
    """
    most = BROADCAST_BYTES // (height * fanout * 64 + 200)
    links, reach = links.checkpoint(), 1
    while reach < height:
        above = links.where(F.col("level") > reach).select(
            F.col("id").alias("_id"), F.col("ancestor").alias("_ancestor"), F.col("subroot").alias("_subroot"),
            F.col("path").alias("_path"))
        links = (links.join(broadcast_if_few(above, most), F.col("ancestor") == F.col("_id"), "left")
                 .select("id", "level", F.coalesce("_ancestor", "ancestor").alias("ancestor"),
                         F.coalesce("subroot", "_subroot").alias("subroot"),
                         F.when(F.col("_path").isNull(), F.col("path"))
                         .otherwise(F.concat("path", "_path")).alias("path")).checkpoint())
        reach *= 2
    return links


def prove(leaf_rows: DataFrame, fanout: int = 8) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path)`` and the further columns of ``leaf_rows``, a table as from ``leaves``.

    Within a section leaves ascend by ``doc_id``, then by digest; equal rows stay
    apart.  ``path`` holds the siblings ``(before, after)`` of each level from the leaf
    to the root.  A section's only leaf is its subroot and an only subroot is the
    root.  An empty table gives an empty result.
    """
    checkpoint_root(leaf_rows.sparkSession)
    carried = [c for c in leaf_rows.columns if c != "section"]
    numbered = ordered_ids(leaf_rows, ["section", "doc_id", "leaf"], "_number")
    sections = (numbered.groupBy("section")
                .agg(F.min("_number").alias("_start"), F.count(F.lit(1)).alias("_leaves")).checkpoint())
    widest, n_sections = sections.agg(F.coalesce(F.max("_leaves"), F.lit(0)), F.count(F.lit(1))).first()

    # The leaves are seven of eight nodes.  They stay together in their runs and join when all runs know their paths.
    runs = (numbered.join(broadcast_if_few(sections), "section")
            .groupBy("section", "_leaves", F.expr(f"(_number - _start) div {fanout}").alias("pos"))
            .agg(F.sort_array(F.collect_list(F.struct("_number", *carried))).alias("run"))
            .withColumn("id", F.struct(F.col("section").alias("tree"), F.lit(1).alias("level"), "pos"))
            .checkpoint())
    alone = F.col("_leaves") == 1
    nodes = runs.select("id", "id.*", F.expr(f"(_leaves + {fanout - 1}) div {fanout}").alias("width"),
                        F.when(alone, F.col("run.leaf")[0])
                        .otherwise(F.sha2(F.array_join("run.leaf", ""), 256)).alias("hash"),
                        F.lit(None).cast("string").alias("subroot"))
    section_levels = max(_levels(widest, fanout) - 1, 0)
    links, subroots = _climb(nodes, section_levels, fanout)
    ranked = ordered_ids(subroots.select("id", "tree", "hash"), ["tree"], "pos")
    top = ranked.select("id", F.lit(TOP).alias("tree"), F.lit(section_levels + 1).alias("level"), "pos",
                        F.lit(n_sections).alias("width"), "hash", F.col("hash").alias("subroot"))
    top_levels = _levels(n_sections, fanout)
    more, roots = _climb(top.select(_NODE), top_levels, fanout)
    root = F.lit(next((row["hash"] for row in roots.select("hash").take(1)), None)).cast("string")

    joined = runs.withColumn("subroot", root).withColumn("above", F.expr("array()"))
    if links + more:
        every = (links + more)[0]
        for part in (links + more)[1:]:
            every = every.unionByName(part)
        paths = _paths_to_root(every, section_levels + top_levels, fanout)
        # A section lower than the highest enters the top tree from its own level.
        first = paths.where("id.level = 1").select("id", "subroot", F.col("path").alias("above"))
        joined = runs.join(first, "id", "left")
    return (joined.select("subroot", "above", "run", alone.alias("alone"), F.posexplode("run").alias("at", "row"))
            .select(*[F.col("row")[c].alias(c) for c in carried], F.coalesce("subroot", root).alias("subroot"),
                    root.alias("root"),
                    F.concat(F.when(F.col("alone"), F.expr("array()"))
                             .otherwise(F.array(_segment(F.col("run.leaf"), F.col("at"), fanout))),
                             F.coalesce("above", F.expr("array()"))).alias("path")))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, at: F.sha2(F.concat(at["before"], below, at["after"]), 256))


def audit(docs: DataFrame, received: DataFrame, columns: Sequence[str] = COLUMNS, section: str = "lang",
          fanout: int = 8) -> DataFrame:
    """Check a later copy of a table, document by document, against the manifest of the table.

    Both tables need ``doc_id``, ``columns`` and ``section``; other columns are ignored.
    Returns one row per row of ``docs``: ``(doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``.  ``proof_sha256`` is the digest of all sibling
    digests in order; ``folded_root`` follows from the received document and the
    original siblings, and ``verified`` says whether it is the root.

    A document that was not received has a null ``folded_root`` and is not verified.
    Where a ``doc_id`` was received more than once, the smallest digest counts.
    """
    arrived = (leaves(received, columns, section).groupBy(F.col("doc_id").alias("_doc_id"))
               .agg(F.min("leaf").alias("_received")))
    rows = (leaves(docs, columns, section).join(arrived, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
            .drop("_doc_id"))
    siblings = F.array_join(F.transform("path", lambda at: F.concat(at["before"], at["after"])), "")
    return (prove(rows, fanout)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    fold(F.col("_received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
