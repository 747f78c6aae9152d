"""Cleaning of raw review text."""

from __future__ import annotations

import unicodedata
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st

from topiclens.functions.cleaning import clean
from topiclens.plans import corpus_jobs


def test_examples():
    assert clean(" Good,  FOOD\r\n:) 2 go!") == "good food 2 go"
    assert clean("can't STOP now\x85½") == "cant stop now ½"
    assert clean(None) == clean("") == clean(" \t!?") == ""
    assert clean("Café") == clean("CAFÉ") == "café"


@given(st.text())
def test_laws(text):
    once = clean(text)
    assert clean(once) == once
    assert clean(unicodedata.normalize("NFD", text)) == clean(unicodedata.normalize("NFC", text))
    assert len(once.splitlines()) <= 1 and once == once.strip(" ") and "  " not in once


def test_files_hold_the_returned_texts(spark, data_dir, tmp_path):
    path = str(tmp_path / "lines")
    got = corpus_jobs.prepare_clustering_input_job(spark, f"{data_dir}/sf0.001", path)
    lines = [line for file in Path(path).glob("part-*") for line in file.read_text(encoding="utf-8").split("\n")[:-1]]
    assert sorted(lines) == sorted(r["text"] for r in got.collect())
    assert got.count() == spark.read.parquet(f"{data_dir}/sf0.001/reviews.parquet").select("review_id").distinct().count()
