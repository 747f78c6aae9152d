"""Merkle manifests against a plain recursive version; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from topiclens.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, fanout):
    """The root over ``nodes``, each a (digest, leaves below), and the siblings of every leaf by level."""
    paths = {name: [] for _, names in nodes for name in names}
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for i, (_, names) in enumerate(run):
                for name in names:
                    paths[name].append(("".join(h for h, _ in run[:i]), "".join(h for h, _ in run[i + 1:])))
            above.append((digest(*[h for h, _ in run]), [name for _, names in run for name in names]))
        nodes = above
    return nodes[0][0], paths


def expected(rows, fanout):
    """(doc_id, leaf, subroot, root, proof digest) of every row, repeated ones included."""
    sections = {}
    for row in rows:
        sections.setdefault(row[2], []).append(row)
    below, subroots, tops = {}, {}, []
    for lang in sorted(sections, key=lambda v: (v is not None, (v or "").encode())):
        members = sorted((row[0], leaf(row)) for row in sections[lang])
        names = [(lang, i) for i in range(len(members))]
        subroots[lang], paths = tree([(h, [name]) for (_, h), name in zip(members, names)], fanout)
        below |= {name: (*member, paths[name]) for member, name in zip(members, names)}
        tops.append((subroots[lang], names))
    root, above = tree(tops, fanout)
    return sorted((doc, h, subroots[name[0]], root, digest(*[b + a for b, a in path + above[name]]))
                  for name, (doc, h, path) in below.items())


def rows(n, langs):
    return [(i, None if i % 5 == 0 else f"s{i % 3}", langs[i % len(langs)], None if i % 7 == 0 else i,
             [None, "", "Ünïcode TEXT", "x" * 5000][i % 4]) for i in range(n)]


@pytest.mark.parametrize("table,fanout", [
    (rows(1, ["en"]), 8), (rows(7, [None]), 8), (rows(70, ["en", None, "de", "en", "", "fr"]), 8),
    (rows(40, ["en"] * 30 + [f"l{i}" for i in range(10)]), 2), (rows(9, ["en"]) + rows(3, ["en"]), 3)])
def test_manifest_matches_a_recursive_tree(spark, table, fanout):
    docs = spark.createDataFrame([(*row, "clash", 7) for row in table], SCHEMA)
    got = merkle.audit(docs, docs, fanout=fanout).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(table, fanout)
    distinct = len({row[0] for row in table}) == len(table)
    assert not distinct or all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_changed_and_missing_documents_are_found(spark):
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows(50, ["en", "de"])], SCHEMA)
    received = docs.where("doc_id != 9").withColumn("text", F.when(F.col("doc_id") == 2, F.lit("forged")).otherwise(F.col("text")))
    got = {r["doc_id"]: (r["folded_root"], r["verified"]) for r in merkle.audit(docs, received).collect()}
    assert {i for i, (_, ok) in got.items() if not ok} == {2, 9}
    assert got[9][0] is None and got[2][0] is not None


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.audit(docs, docs).collect() == []
