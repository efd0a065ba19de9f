"""Words and shingles of whole texts as arrays of 64-bit hashes.

Words are runs of characters other than space and the control characters tab to carriage
return; letters A-Z count as a-z. Everything works on the UTF-8 bytes that Arrow hands to
a task, so no Python object is made per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Bytes hashed in one go; a word longer than half of it is hashed on its own.
BLOCK_BYTES = 1 << 20

_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Per byte value: whether it is white space, and a random 64-bit number (A-Z as a-z)."""
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    numbers = np.random.default_rng(20240101).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    numbers[65:91] = numbers[97:123]
    return space, numbers


_SPACE, _NUMBER = _letters()


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(1 << 14, 1 << int(n + 1).bit_length())
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z = z * np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def utf8_values(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text of an Arrow string column as an array of its bytes, empty for null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    size = len(column)
    if not size:
        return
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + size + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    nulls = column.is_null().to_numpy(zero_copy_only=False) if column.null_count else None
    for i in range(size):
        yield raw[0:0] if nulls is not None and nulls[i] else raw[ends[i] : ends[i + 1]]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    outside = np.ones(len(data) + 2, dtype=np.int8)
    outside[1:-1] = _SPACE[data]
    edges = np.flatnonzero(np.diff(outside))
    return edges[0::2], edges[1::2]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_NUMBER[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words (A-Z as a-z) have equal hashes."""
    starts, ends = word_spans(data)
    if len(data) <= BLOCK_BYTES // 2:
        return _hash_block(data, starts, ends)
    out, i = np.empty(len(starts), dtype=np.uint64), 0
    while i < len(starts):
        first = starts[i]
        if ends[i] - first > BLOCK_BYTES // 2:
            word = data[first : ends[i]].tobytes().lower()
            out[i] = xxhash.xxh64_intdigest(word)
            i += 1
            continue
        stop = max(i + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        long_words = np.flatnonzero(ends[i:stop] - starts[i:stop] > BLOCK_BYTES // 2)
        stop = i + int(long_words[0]) if len(long_words) else stop
        out[i:stop] = _hash_block(data[first : ends[stop - 1]], starts[i:stop] - first, ends[i:stop] - first)
        i = stop
    return out


def shingle_set(data: np.ndarray, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words gives its whole word sequence as the only shingle; a text
    without words gives none.
    """
    hashes = word_hashes(data)
    count = len(hashes)
    if not count:
        return hashes
    width = min(words, count)
    total = np.full(count - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_GOLDEN) + hashes[k : count - width + 1 + k]
    return np.unique(mix(total))
