"""Vectorised words and rolling hashes over Arrow text columns.

A chunk is a run of up to 2048 rows whose texts take about 128 kB, so that its arrays stay in
the processor's cache and memory does not follow the batch size; only a single longer
text makes a longer chunk.  All
positions are byte or word positions within the chunk; ``bounds`` has the
position where each row begins and, at the end, the length.

Hashes are polynomials modulo 2**64 over random values of the bytes or words
(Rabin-Karp), passed through a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from cograph.llm.frames import text_column

CHUNK_BYTES = 1 << 17
CHUNK_ROWS = 2048
LONG_WORD = 512
BASE = 0x9E3779B97F4A7C15 | 1
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(1 << n.bit_length(), 2 * CHUNK_BYTES)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    up, _ = powers(len(values))
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=out[1:])
    return out


def spans_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every half-open span of what ``sums`` was made from."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` values from every position on, row borders ignored."""
    n = max(len(sums) - width, 0)
    _, down = powers(len(sums))
    return mix((sums[width:] - sums[:n]) * down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from every position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


@dataclass
class Chunk:
    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Cut batches into chunks.  Null texts count as empty."""
    for batch in batches:
        texts = text_column(batch)
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
            last = min(last, first + CHUNK_ROWS, len(texts))
            yield Chunk(batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first])
            first = last


@dataclass
class Words:
    starts: np.ndarray  # byte positions
    ends: np.ndarray
    bounds: np.ndarray  # word positions where the rows begin

    def hashes(self, data: np.ndarray, folded: bool = False) -> np.ndarray:
        sums = prefix_sums((FOLDED_VALUES if folded else BYTE_VALUES)[data])
        out = spans_hash(sums, self.starts, self.ends)
        # Polynomials modulo a power of two mistake some very long patterns for each other.
        for i in np.flatnonzero(self.ends - self.starts >= LONG_WORD):
            word = data[self.starts[i]:self.ends[i]].tobytes()
            out[i] = int.from_bytes(blake2b(word.lower() if folded else word, digest_size=8).digest(), "little")
        return out


def find_words(chunk: Chunk, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that separate nothing; no word crosses rows."""
    inside = ~separators[chunk.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(chunk.bounds))
    heads, tails = chunk.bounds[:-1][full], chunk.bounds[1:][full] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, chunk.bounds))


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which ``width`` values lie in one row, and those rows."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - skipped[rows] + bounds[:-1][rows], rows


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window that begins at one of the distinct ``starts``."""
    steps = np.zeros(size + 1, dtype=np.int32)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps[:-1]) > 0


def runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of set flags, cut at row borders: starts, ends, and per row
    where its runs begin (with the count at the end)."""
    edge = np.zeros(len(flags) + 1, dtype=bool)
    edge[bounds] = True
    begins = flags & (np.concatenate(([True], ~flags[:-1])) | edge[:-1])
    stops = flags & (np.concatenate((~flags[1:], [True])) | edge[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def list_values(column: pa.ListArray) -> np.ndarray:
    """All numbers in a column of lists, as unsigned hashes."""
    return np.asarray(column.flatten()).view(np.uint64)
