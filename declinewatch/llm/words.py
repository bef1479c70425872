"""Words of UTF-8 texts as 64-bit hashes, computed for a whole Arrow batch at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ASCII letters count in lower case.  Two
different words share a hash with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of a polynomial over the bytes of a word and of two bit mixers.
BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= MIX_1
    x ^= x >> np.uint64(27)
    x *= MIX_2
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """For each byte value: its 64-bit code (0 for white space) and whether it is white space."""
    values = np.arange(256, dtype=np.uint64)
    upper = (values >= 65) & (values <= 90)
    blank = (values == 32) | ((values >= 9) & (values <= 13))
    codes = mix(np.where(upper, values + np.uint64(32), values) + np.uint64(1))
    codes[blank] = 0
    return codes, blank


CODES, BLANK = _byte_codes()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without copying, and the n + 1 offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole rows of about ``limit`` bytes: (first row, rows), so that work space stays small."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds = text_buffer(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def _hash_segment(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hashes of whole words from the codes of their bytes; ``begins`` are the first bytes of the words."""
    # The blanks after a word have code 0, so a word's sum may run up to the next word.
    widths = np.diff(np.append(begins, len(codes)))
    place = np.arange(begins[0], len(codes)) - np.repeat(begins, widths)
    powers = np.cumprod(np.full(int(widths.max()) + 1, BYTE_STEP, dtype=np.uint64))
    return mix(np.add.reduceat(codes[begins[0] :] * powers[place], begins - begins[0]))


def placed_words(
    data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = BLANK, segment: int = 1 << 20
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and last byte of every word in the rows that ``bounds`` cuts ``data`` into.

    ``apart`` says for each byte value whether it separates words.
    """
    blank = apart[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    rows = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[rows] = ~blank[rows]  # a word never runs on into the next row
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    codes = np.where(apart, np.uint64(0), CODES)
    parts, at = [], 0
    while at < len(starts):  # segments of whole words, however long a row is
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + segment)))
        stop = starts[end] if end < len(starts) else len(data)
        parts.append(_hash_segment(codes[data[starts[at] : stop]], starts[at:end] - starts[at]))
        at = end
    ends = np.flatnonzero(~blank & np.append(blank[1:] | begins[1:], True))
    return np.concatenate(parts), starts, ends


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of every row, in order.

    Returns the word hashes of all rows one after another, the n + 1 offsets of
    the rows in them, and for each word its last two bytes as one number.
    """
    data, bounds = text_buffer(column)
    hashes, starts, ends = placed_words(data, bounds)
    if not len(starts):
        return hashes, np.zeros(len(bounds), np.int64), starts
    last = data[ends].astype(np.int64) | 32
    before = np.where(ends > starts, data[np.maximum(ends - 1, 0)].astype(np.int64) | 32, 0)
    return hashes, np.searchsorted(starts, bounds).astype(np.int64), before * 256 + last


def hashed_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of every row as hashes in ascending order, and the rows' offsets in them.

    A row with fewer than ``width`` words, but at least one, has its whole word
    sequence as its only shingle.
    """
    words, bounds, _ = hashed_words(column)
    sizes = np.diff(bounds)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    rows = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(len(rows)) + (bounds[:-1] - offsets[:-1])[rows]
    ends = bounds[1:][rows]
    total = np.zeros(len(rows), np.uint64)
    for k in range(width):
        at = first + k
        total = mix(total + np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(k)))
    for a, b in zip(offsets[:-1], offsets[1:]):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    return total[new], np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(sizes)))]).astype(np.int64)
