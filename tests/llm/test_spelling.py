"""Spelling variants against a comparison of all pairs of words; all words are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from topiclens.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=10):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None)
                  for w, n in counts.items())


def by_word(rows):
    return sorted(map(tuple, rows), key=lambda r: r[0])


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 7))) for _ in range(400)}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in sorted(words)}
    counts |= {"z" * 60: 5, "z" * 59: 70, "z" * 61: 900, "z" * 40: 3, "z" * 39: 40, "😀b": 3, "😀": 50}
    df = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, form string")
    got = spelling.variant_groups(df)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert by_word(got.collect()) == expected(counts)
    assert any(r[1] != r[2] for r in expected(counts) if r[1])  # some forms have forms of their own


def test_full_filters_lose_no_pair(spark, monkeypatch):
    counts = {"".join(p): i + 1 for i, p in enumerate(np.random.default_rng(4).choice(list("abcd"), (300, 5)))}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    monkeypatch.setattr(spelling.vocabulary_filters, "__defaults__", (16,))  # two blocks for 300 words
    assert by_word(spelling.variant_groups(df).collect()) == expected(counts)


@pytest.mark.parametrize("least_length,least_count", [(1, 1), (7, 2)])
def test_words_are_counted_over_whole_texts(spark, least_length, least_count):
    texts = ["Éclairs ÉCLAIRS éclairs Letters2letters", None, "", "a-b", "letters " * 30_000, "×÷ naïveté Naïveté"]
    docs = spark.createDataFrame([(t, 1) for t in texts] + [(texts[0], 1)], "text string, n int")
    counts = Counter(w.translate(str.maketrans(spelling.CAPITALS, spelling.SMALL)) for t in [*texts, texts[0]] if t
                     for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    want = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    assert {r["word"]: r["n"] for r in spelling.count_words(docs, least_length, least_count).collect()} == want


def test_empty_table(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).collect() == []
