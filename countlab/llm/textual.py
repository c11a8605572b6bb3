"""Vectorised word and shingle hashing over Arrow string columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers, in chunks of
bounded size, so a batch of long documents never multiplies in memory.  All
hashes are 64-bit and depend only on the bytes of the words, not on where the
words stand or how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_WEIGHTS = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(8)], dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}

# Byte classes: white space ends a word; the lower-case table folds A-Z only.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Anything but ASCII letters, digits and bytes of non-ASCII characters.
PUNCTUATION = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a fixed bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = 1 << 20
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` bytes, at most ``max_rows``.

    Yields (first row, bytes, offsets of the rows within the bytes); nulls
    read as empty texts.  A longer text forms a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that results per batch stay small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of non-separator bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    # A word that runs over a row boundary is two words.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, rows


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * CHUNK_BYTES:
            _powers[name] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes, equal for equal bytes anywhere."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, len(data) + 1)[:len(data)],
              out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, len(data) + 1)[starts])


def combine(words: np.ndarray, count: int, stride: int = 1) -> np.ndarray:
    """Hash of ``count`` consecutive (or every ``stride``-th) words, from each start."""
    length = len(words) - (count - 1) * stride
    if length <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(length, count * 64 + stride, dtype=np.uint64)
    for k in range(count):
        total += words[k * stride:k * stride + length] * _WEIGHTS[k]
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct word-shingle hashes of each text, one array per row.

    Words are runs of non-white-space with A-Z lowered.  A text with fewer
    than ``size`` words has its whole word sequence as its only shingle; a text
    without words has none.
    """
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        shingles = combine(words, size)
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= size:
                found = np.sort(shingles[first:last - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif last > first:
                yield combine(words[first:last], int(last - first))
            else:
                yield np.empty(0, dtype=np.uint64)
