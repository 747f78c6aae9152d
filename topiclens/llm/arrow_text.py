"""Text columns of Arrow batches as NumPy arrays, for operators that read whole texts character by character."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Word separators: U+0020 and U+0009 to U+000D.
SEPARATORS = (0x20, *range(0x09, 0x0E))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``most`` bytes of text; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        begun = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, begun + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE_CODES = mixed(_FOLDED + np.uint64(1))
_IS_WORD = ~np.isin(np.arange(256), SEPARATORS)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def segment_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of ``codes``: polynomials taken from running sums, whatever their lengths."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def unspaced(raw: np.ndarray) -> np.ndarray:
    """The first bytes of characters of scripts written without spaces: Chinese, Japanese, Thai, Lao, Tibetan, Burmese, Khmer."""
    at = np.flatnonzero(raw >= 0xE0)
    lead, second = raw[at], raw[np.minimum(at + 1, len(raw) - 1)]
    return at[(lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8)
              | (lead == 0xE1) & np.isin(second, (0x80, 0x81, 0x9E, 0x9F))
              | (lead == 0xEF) & ((second >= 0xA4) & (second <= 0xAB) | (second >= 0xBC) & (second <= 0xBE))
              | (lead == 0xF0) & (second >= 0xA0)]


def words(raw: np.ndarray, offsets: np.ndarray,
          alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, ends, counts)``: all words with A to Z lower-cased, their bytes, and the words per text.

    Characters that begin at the bytes ``alone`` are words of their own.
    """
    word = _IS_WORD[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    if alone is not None and len(alone):
        after = alone + np.where(raw[alone] >= 0xF0, 4, 3)
        first[alone] = last[after - 1] = True
        before, after = alone[alone > 0] - 1, after[after < len(raw)]
        last[before], first[after] = word[before], word[after]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return segment_hashes(_BYTE_CODES[raw], starts, ends), starts, ends, np.diff(np.searchsorted(starts, offsets))


def shingles(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)``: each text's distinct ``width``-word shingles, sorted within the text.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, _, _, n_words = words(raw, offsets)
    begins = np.concatenate([[0], np.cumsum(n_words)])
    n = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begins[text]
    codes = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < begins[text + 1]
        codes = mixed(codes + np.where(inside, hashes[np.minimum(at + k, max(len(hashes) - 1, 0))], np.uint64(0))
                      + np.uint64(k + 1)) if len(hashes) else codes
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.bincount(text[new], minlength=len(n))
