"""The corpus operators on small tables, against brute force; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import re
import struct

import numpy as np
import pytest
import zstandard

from topiclens.llm import (exact_dedup, jaccard_join, language_id, license_scan, mixing, neighbours, packing, span_dedup,
                           toxicity, warc)

DOCS = "doc_id long, text string, lang string, source string, size string"


def random_words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(list(letters), rng.integers(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    base = [random_words(rng, 60) + ". " + random_words(rng, 30) + "." for _ in range(12)]
    edited = base[0].split(" ")
    edited[5] = "changed"
    texts = base + [base[0], " " + base[0].replace(" ", "\n"), " ".join(edited), None, "", " \t\n", "one two", "one two",
                    "x" * 50_000, random_words(rng, 9000), "1 2 3 !!"]
    rows = [(i, t, "aa" if i % 2 else None, [None, "s1", "s2"][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], DOCS)


def plain(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_exact_duplicates_match_brute_force(spark, docs):
    groups = {}
    for i, t in plain(docs):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i))
    want = sorted((i, min(groups[k])[1], len(groups[k]), hashlib.sha256(k.encode()).hexdigest())
                  for k, g in groups.items() for _, i in g)
    got = exact_dedup.duplicate_groups(docs)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got.collect()) == want
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_chunks_join_to_the_text_and_follow_its_content(spark):
    rng = np.random.default_rng(0)
    text = "".join("a" * n + "," + str(n) for n in rng.integers(1, 60, 2000))
    rows = spark.createDataFrame([(text,), ("new" + text,)], "t string")
    a, b = (r["c"] for r in rows.select(exact_dedup.chunks(rows["t"], 100, 400).alias("c")).collect())
    assert "".join(a) == text and len(set(a) & set(b)) > len(a) / 2


def test_apportionment_equals_dealing_seats_one_by_one(spark):
    votes = [53.0, 24.0, 23.0, 7.5, 0.0]
    parties = spark.createDataFrame(list(enumerate(votes)), "p int, votes double")
    from pyspark.sql import functions as F
    for seats in (1, 7, 40):
        want = [0] * len(votes)
        for _ in range(seats):
            want[max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        got = mixing.apportion(parties, "votes", F.lit(seats), [], ["p"]).orderBy("p").collect()
        assert [r["quota"] for r in got] == want


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_sources(docs, block_words=1).collect()
    total = sum(r["size"] for r in rows)
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    mix = mixing.mix_sources(docs)
    words = sum(len((r["text"] or "").split()) for r in mixing.apply_mix(docs.dropDuplicates(["doc_id"]), mix).collect())
    assert abs(words - 1.5 * total) < 0.05 * total
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tiny_sources_meet_their_targets_too(spark):
    rows = [(1, "one two three", "a"), (2, "word " * 5000, "b"), (3, "word " * 4000, "c"), (4, "one", None)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["taken"] for r in got if r["doc_id"] in (1, 4)} == {1: 6, 4: 2}
    assert all(abs(r["taken"] - r["target"]) <= 1 for r in got)


@pytest.mark.parametrize("percent,limit", [(85, 4_000_000), (60, 300)])
def test_similar_groups_match_brute_force(docs, percent, limit):
    sets, root = {}, {}
    for i, t in plain(docs):
        ws = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        sets[i] = {tuple(ws[k:k + 4]) for k in range(max(1, len(ws) - 3))} if ws else set()
        root[i] = i
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = jaccard_join.similar_groups(docs, 4, percent, limit).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(got) == docs.count()


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, random_words(rng, 40, "aeioulmn" if i % 2 else "krstzxyu"), "xx" if i % 2 else "yy") for i in range(80)]
    docs = spark.createDataFrame(rows + [(80, None, "xx"), (81, "123 ...", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.predicted_languages(docs).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[80]["lang_pred"] == got[81]["lang_pred"] == "und" and got[80]["score"] == 0
    assert sorted(r["doc_id"] for r in language_id.keep_identified(docs).collect()) == list(range(80))
    assert language_id.predicted_languages(docs.limit(0)).count() == 0


def test_rare_words_of_a_large_corpus_stay_known(spark):
    rng = np.random.default_rng(8)
    rare = random_words(rng, 60, "klmnopqr").split()
    rows = [(i, random_words(rng, 500) * 80, "xx") for i in range(12)] + [(12, " ".join(rare), "xx")]
    new = [(13, " ".join(rng.permutation(rare)), None)]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs).count() == 14


def test_texts_as_unusual_as_labelled_ones_are_kept(spark):
    rng = np.random.default_rng(9)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 400)]
    rows = [(i, "ab " * (200 + i), "xx") for i in range(300)]
    rows += [(i, random_words(rng, 30, letters), "xx" if i < 400 else None) for i in range(300, 410)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs).count() == 410


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path).collect()
    texts = dict(plain(docs))
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [x for p in pieces for x in p["ids"]] == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    for s in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_ids_of_a_small_vocabulary_take_two_bytes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.cut_documents(docs, path).schema["ids"].dataType.simpleString() == "array<smallint>"


def test_cutting_patterns_use_every_item_in_nearly_the_fewest_bins():
    rng = np.random.default_rng(2)
    full = [np.diff([0, *sorted(rng.choice(np.arange(1, 64), rng.integers(0, 5), replace=False)), 64]) for _ in range(3000)]
    demand = np.bincount(np.concatenate(full), minlength=65)[1:]
    plan = packing.cutting_patterns(demand)
    assert (sum(n * p for n, p in plan) == demand).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for _, p in plan)
    assert 3000 <= sum(n for n, _ in plan) <= 3030


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, block_rows=800).collect()
    exact = vectors.astype(float)
    hits = 0
    for i in range(0, 1500, 20):
        scores = exact @ exact[i]
        scores[i] = -np.inf
        hits += len(set(np.argsort(-scores)[:5]) & {r["vec_id"] for r in got if r["query_id"] == i})
    assert len(got) == 75 * 5 and hits >= 0.9 * len(got)


def test_archives_return_what_was_written(spark):
    rows = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (7, "u", "x" * 300_000)]
    back = warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["page_id"]: r for r in back.collect()}
    assert {i: got[i]["refers_to"] for i in got} == {1: None, 2: None, 3: 1, 7: None}
    assert bytes(got[1]["payload"]).decode() == "<p>é</p>" and got[3]["payload_bytes"] == 9 and got[7]["payload_bytes"] == 300_000


def test_archives_with_a_dictionary_or_damage():
    records = [warc.encode_record(i, "u", f"page {i} of a site with text".encode() * 20, None, "now") for i in range(200)]
    dictionary = warc.train_dictionary(records, 2000)
    raw = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    frames = b"".join(zstandard.ZstdCompressor(dict_data=dictionary).compress(r) for r in records)
    data = struct.pack("<II", warc.DICTIONARY_FRAME, len(raw)) + raw + frames
    assert list(warc.read_frames(io.BytesIO(data), piece=100)) == records
    with pytest.raises(warc.ArchiveError):
        list(warc.read_frames(io.BytesIO(data[:-5])))
    with pytest.raises(warc.ArchiveError):
        warc.decode_record(records[0].replace(b"page 0", b"page 9", 1))


def test_toxic_texts_are_found_among_held_out_ones(spark):
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(300):
        words = random_words(rng, 40).split()
        if i % 4 == 0:
            words[::8] = ["zzrude"] * len(words[::8])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(300, None), (301, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(300, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.predicted_toxicity(docs, known).collect()}
    assert len(got) == 302 and all(got[i]["predicted"] == toxic for i, toxic in labels)
    assert toxicity.predicted_toxicity(docs, known.limit(0)).count() == 302


def test_repeated_passages_are_removed_from_later_texts(spark):
    rng = np.random.default_rng(6)
    passage = " ".join(random_words(rng, 12) + "." for _ in range(5)) + " "
    own = [random_words(rng, 20) + ". " for _ in range(4)]
    rows = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3]), (3, "Yes. No."), (4, "Yes. No."), (5, None)]
    got = {r["doc_id"]: r["text"] for r in
           span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**dict(rows), 2: own[2] + own[3]}


def test_marked_sentences_match_brute_force(spark):
    rng = np.random.default_rng(12)
    pool = [random_words(rng, int(n)) + ". " for n in rng.integers(1, 14, 40)]
    texts = ["".join(pool[i] for i in (int(rng.integers(0, 30)) + np.arange(rng.integers(0, 11)))) for _ in range(120)]
    rows = [*enumerate(texts), (200, None), (201, ""), (0, texts[0])]
    spans = {}
    for doc, text in enumerate(texts):
        parts = [part + ". " for part in text.split(". ")[:-1]]
        sizes = [len(part.split()) for part in parts]
        for i in range(len(parts)):
            for back in (False, True):  # the shortest run of two or more sentences and 16 words from here, and up to here
                ends = range(i + 2, len(parts) + 1) if not back else range(i - 1, -1, -1)
                for j in ends:
                    a, b = (i, j) if not back else (j, i + 1)
                    if sum(sizes[a:b]) >= 16:
                        spans.setdefault("".join(parts[a:b]), set()).add((doc, a, b))
                        break
    removed = {}
    for places in spans.values():
        for doc, a, b in places:
            if (doc, a) != min(places)[:2]:
                removed.setdefault(doc, set()).update(range(a, b))
    got = span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["removed"] for r in got if r["removed"]} == {doc: len(lost) for doc, lost in removed.items()}


def test_no_documents_have_no_repeated_spans(spark):
    assert span_dedup.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string, span long")).count() == 0


def test_whole_copies_and_passages_with_a_short_end_are_removed(spark):
    rng = np.random.default_rng(10)
    text = " ".join(random_words(rng, n) + "." for n in (20, 18, 3, 2))
    own = [random_words(rng, 20) + ". " for _ in range(2)]
    rows = [(1, text), (2, text), (3, own[0] + text + " " + own[1])]
    got = {r["doc_id"]: r["text"] for r in
           span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: text, 2: "", 3: own[0] + own[1]}


@pytest.mark.parametrize("first,stop", [(0x4E00, "。"), (0x0E01, " ")])
def test_repeated_passages_are_removed_in_scripts_without_spaces(spark, first, stop):
    rng = np.random.default_rng(11)
    line = lambda n: "".join(chr(first + c) for c in rng.integers(0, 40, n)) + stop
    passage, own = line(30) + line(12) + line(5), [line(20) for _ in range(4)]
    rows = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3])]
    got = {r["doc_id"]: r["text"] for r in
           span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: own[2] + own[3]}


def test_license_notices_are_found_wherever_they_stand(spark):
    rng = np.random.default_rng(7)
    rows = [(i, random_words(rng, i) + " released under the MIT license! " + random_words(rng, 9)) for i in range(12)]
    rows += [(20, None), (21, "MIT"), (22, random_words(rng, 50)), (23, "released under the moon")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, "MIT") for i in range(12)]


def test_licenses_and_versions_are_told_apart(spark):
    gnu = "you can redistribute it under the terms of the GNU {} as published by the Free Software Foundation, either " \
          "version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the " \
          "following conditions are met: 1. in the documentation and/or other materials provided with the distribution. "
    notices = [
        ("GPL-2.0-or-later", gnu.format("General Public License", 2)),
        ("GPL-3.0-or-later", gnu.format("General Public License", 3)),
        ("LGPL-2.1-or-later", gnu.format("Lesser General Public License", 2.1)),
        ("AGPL-3.0-or-later", gnu.format("Affero General Public License", 3)),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0-or-later", "Licensed under the GNU General Public License v3.0 or later."),
        ("BSD-2-Clause", bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHORS"),
        ("BSD-3-Clause", bsd + "Names may not be used to endorse or promote products derived from this software without "
                               "specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE AUTHORS"),
        ("ISC", license_scan.NOTICES["ISC"][0]),
        ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0."),
        ("MIT", "This project is licensed under the terms of the MIT license."),
        ("MIT", "Distributed under the MIT License."),
        ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
        ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later"),
        ("Apache-2.0", "Licensed under the Apache License 2.0"),
        ("GPL-3.0-or-later", "This is free software under GPLv3 or later."),
        ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    got = license_scan.scan_licenses(docs).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_token_ids_of_letters_from_many_alphabets():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = np.random.default_rng(21)
    letters = [chr(i) for i in (*range(0x20, 0x250), *range(0x250, 0x2B0, 7), 0x2C65, 0x1E9E)] + list("   aeinrst")
    texts = ["".join(rng.choice(letters, rng.integers(1, 40))) for _ in range(3000)] + ["Əli Bakıda yaşayır", "İSTANBUL ɓ Ɓ"]
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in packing.WordEncoder(definition).encode(texts)] == want


def test_corpus_without_languages_stays_whole(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, language_id.keep_identified(docs).collect())) == sorted(map(tuple, docs.collect()))
