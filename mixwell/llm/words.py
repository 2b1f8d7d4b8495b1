"""Word boundaries and word hashes of whole text columns, in numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  In UTF-8
these separators never occur inside a longer character, so the byte view and
the character view agree.  Hashes are 64-bit polynomials over the bytes of a
span, finished with an avalanche step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at a time, and bytes of text in one slice of a column.
BLOCK = 1 << 20
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    """base**0 .. base**BLOCK modulo 2**64, by doubling."""
    if base not in _POWERS:
        out, filled, step = np.ones(BLOCK + 1, dtype=np.uint64), 1, base
        while filled < len(out):
            more = min(filled, len(out) - filled)
            out[filled : filled + more] = out[:more] * np.uint64(step)
            filled, step = filled + more, step * step % (1 << 64)
        _POWERS[base] = out
    return _POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Avalanche step: every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each of the ascending, non-overlapping spans of a byte array."""
    out = np.zeros(len(starts), dtype=np.uint64)
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    total = np.zeros(BLOCK + 1, dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = int(np.searchsorted(ends, at + BLOCK, side="right"))
        if j <= i:  # one span is longer than a block
            digest = hashlib.blake2b(data[at : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = np.frombuffer(digest, dtype=np.uint64)[0]
            i += 1
            continue
        block = data[at : int(ends[j - 1])]
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=total[1 : len(block) + 1])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows.

    A null row has the length of an empty one.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None or not data.size:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of all rows; a word never crosses rows."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = space[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[1:-1] = space[1:]
    edge[bounds] = True
    return starts, np.flatnonzero(~space & edge[1:]) + 1


def column_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, and the n+1 offsets of each row's words.

    ``lower`` folds the letters A-Z, and only these.
    """
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds)
    return span_hashes(LOWER[data] if lower else data, starts, ends), np.searchsorted(starts, bounds)


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text; a longer text is alone."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + n]
    return mix(out)


def row_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Which windows over the joined rows lie inside a single row."""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    change = np.zeros(n + width + 1, dtype=np.int32)
    cuts = offsets[1:-1]
    np.add.at(change, np.maximum(cuts - width + 1, 0), 1)
    np.add.at(change, cuts, -1)
    return np.cumsum(change[:n]) == 0
