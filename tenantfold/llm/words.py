"""Words of whole Arrow batches as NumPy arrays: where they lie, their hashes, and hashes of word runs.

A batch of texts is one UTF-8 buffer with offsets, so words are found and hashed for all its texts
at once instead of one Python string at a time. Hashes are polynomials over bytes (for a word) and
over words (for a run), modulo 2**64 and mixed at the end; long words get a digest instead; equal input always gives equal hashes, on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# the bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return
BLANKS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 4 << 20
POLYNOMIAL_BYTES = 128  # longer words are hashed by a digest
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, and 1 modulo 4, so that powers keep nearly all bits apart
_BLOCK = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text makes a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one offset more than texts). Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case and every other byte unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def spans(data: np.ndarray, offsets: np.ndarray, blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and how many words each text has."""
    solid = np.ones(256, bool)
    solid[list(blanks)] = False
    inside = solid[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]  # a word never runs on into the next text
    begins[full] = inside[full]
    ends[full[1:] - 1] = inside[full[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.diff(np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK, n)
    if size not in _TABLES:
        pair = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        if size > _BLOCK:
            return pair  # one very long word; not worth keeping
        _TABLES[size] = pair
    return _TABLES[size]


def hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span; spans are in ascending order and do not overlap."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, low + _BLOCK - 1, "right")))
        up, down = _tables(int(stops[last - 1] - low) + 1)
        part = data[low : stops[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_SYMBOLS[part] * up[: len(part)], out=sums[1:])
        a, b = starts[first:last] - low, stops[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        first = last
    out = mix(out)
    # Long texts can be built whose polynomials agree modulo 2**64 for any base; these few get a digest.
    for i in np.flatnonzero(stops - starts > POLYNOMIAL_BYTES):
        out[i] = int.from_bytes(blake2b(data[starts[i] : stops[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``length`` successive words, by joining runs of half that length."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total, covered, part, size = None, 0, words, 1
    while True:
        if length & size:
            n = len(words) - covered - size + 1
            tail = part[covered : covered + n]
            total = tail if total is None else total[:n] * np.uint64(pow(_BASE, size, 2**64)) + tail
            covered += size
        if covered == length:
            return mix(total)
        part = part[: len(part) - size] * np.uint64(pow(_BASE, size, 2**64)) + part[size:]
        size *= 2


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of a batch, the row of its text and its position in that text, from words per text."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def planes(values: np.ndarray) -> np.ndarray:
    """The bytes of ``values`` by significance: all lowest bytes, then the next. Shuffles compress that far better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).ravel()


def from_planes(data: bytes, dtype) -> np.ndarray:
    """The inverse of :func:`planes`."""
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def packed(parts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows take ``sizes`` bytes each from ``parts``."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(parts))])
