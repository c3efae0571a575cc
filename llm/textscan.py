"""Vectorised word scanning and hashing over Arrow text columns.

Tasks of the corpus operators read texts as Arrow batches. The helpers here turn the raw UTF-8 bytes of
many texts into flat numpy arrays (word starts, ends, owning row, 64-bit hashes) without a Python loop
over words. Work is done in slices of bounded size, so memory does not follow the size of a batch; a
single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes inside any of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that are runs of anything but blanks (space, tab to carriage return).
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of lower-case letters, digits and anything outside ASCII.
LETTER_OR_DIGIT = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP_LOW = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2 ** 64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts. Word ``i`` is ``data[start[i]:end[i]]`` and belongs to text ``row[i]``."""

    data: np.ndarray       # bytes of all texts, with eight zero bytes behind the last
    text_at: np.ndarray    # offset of each text in ``data``, and the end of the last
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray      # number of words before each text, and the total

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, the same in every task."""
        size = self.end - self.start
        wide = np.ndarray((len(self.data) - 7,), dtype="<u8", buffer=self.data, strides=(1,))
        out = size.astype(np.uint64) * _STEP + _STEP
        out = mix(out ^ (wide[self.start] & _KEEP_LOW[np.minimum(size, 8)])) if len(size) else out
        rest, done = np.flatnonzero(size > 8), 8
        while len(rest):
            block = wide[self.start[rest] + done] & _KEEP_LOW[np.minimum(size[rest] - done, 8)]
            out[rest] = mix(out[rest] * _STEP + block)
            done += 8
            rest = rest[size[rest] > done]
        return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column (nulls are empty) and the offset of each row; eight zero bytes follow."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(at):
        at = np.zeros(1, dtype=np.int64)
    out = np.zeros(int(at[-1] - at[0]) + 8, dtype=np.uint8)
    if at[-1] > at[0]:
        out[:-8] = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]]
    return out, at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds at most ``most`` bytes of text, or one longer text."""
    texts = batch.column(batch.schema.get_field_index(column))
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def scan(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """Find the words of every text: the longest runs of ``word_bytes``, after lower-casing A-Z if asked."""
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
        data[-8:] = 0
    inside = np.zeros(len(data) - 8 + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data[:-8]]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # a word that runs over the end of a text is cut there
    cuts = at[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data) - 8)])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Words(data, at, start, end, row, first)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    known = _POWERS.get(0)
    if known is None or len(known[0]) < n:
        base = 0x2545F4914F6CDD1D
        out = []
        for b in (base, pow(base, -1, 2 ** 64)):
            steps = np.full(max(n, 1 << 16), b, dtype=np.uint64)
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[0] = known = (out[0], out[1])
    return known[0][:n], known[1][:n]


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values; entry ``i`` covers ``values[i:i + length]``."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * up[:-1], out=total[1:], dtype=np.uint64)
    return mix((total[length:] - total[:n]) * down[:n] + np.uint64(length))


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin[i]:end[i]]`` for each ``i``."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * up[:-1], out=total[1:], dtype=np.uint64)
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of ``keys[i:i + width]`` for each ``i``; of equal ones, the first."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    best = np.arange(len(keys))
    span = 1
    while span * 2 <= width:
        left, right = best[:-span], best[span:]
        best = np.where(keys[right] < keys[left], right, left)
        span *= 2
    left, right = best[:n], best[width - span:width - span + n]
    return np.where(keys[right] < keys[left], right, left)
