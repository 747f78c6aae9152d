"""Tokenizer and line-splitting expressions.

The clustering jobs treat review text as already cleaned: tokens are the
pieces between single spaces.  These expressions reproduce Java's
``String.split(" ")`` exactly, which differs from Spark's ``split``:
trailing empty tokens are dropped, leading and inner ones kept, the empty
string gives ``[""]`` and a string of only spaces gives ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _empty() -> Column:
    return F.array().cast("array<string>")


def newline_to_space(text: Column | str) -> Column:
    """Every CR and every LF becomes one space (a review is one line)."""
    t = F.col(text) if isinstance(text, str) else text
    # Searching for two characters is several times faster than translating every one.
    return F.replace(F.replace(t, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def tokens(text: Column | str, newlines_to_space: bool = True) -> Column:
    """Ordered tokens of ``text``; null text gives an empty array."""
    t = F.col(text) if isinstance(text, str) else text
    if newlines_to_space:
        t = newline_to_space(t)
    trimmed = F.rtrim(t)
    return (F.when(t.isNull(), _empty())
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", _empty())
            .otherwise(F.split(trimmed, " ")))


def split_lines(body: Column | str) -> Column:
    """Lines of a text file ending in LF, CRLF or a lone CR.

    Blank lines between terminators are kept; text after the last
    terminator is a line only when it is non-empty.
    """
    b = F.col(body) if isinstance(body, str) else body
    parts = F.split(b, "\r\n|\r|\n")
    return F.when(F.element_at(parts, -1) == "",
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
