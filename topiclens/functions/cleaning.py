"""Cleaning raw text for clustering: composed letters, lower case, no punctuation, single spaces."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_DROPPED = regex.compile(r"[^\p{White_Space}\p{L}\p{M}\p{N}]+")
_SPACES = regex.compile(r"\p{White_Space}+")


def clean(text: str | None) -> str:
    """Composed (NFC) lower-case letters, marks and numbers of ``text``, words parted by one space.

    All other characters are deleted, so "can't" becomes "cant".  Null gives "".
    """
    small = _DROPPED.sub("", unicodedata.normalize("NFC", text or "").lower())
    return unicodedata.normalize("NFC", _SPACES.sub(" ", small).strip(" "))


def cleaned(text: Column | str) -> Column:
    """``clean`` in Arrow batches; Spark itself has no function that composes letters."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(clean, na_action=None)

    return run(text)
