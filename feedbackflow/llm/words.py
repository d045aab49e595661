"""Words, word shingles and 64-bit hashing shared by the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased; these are the words of ``bytes.lower().split()`` on UTF-8 text.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same in every process."""
    rng = np.random.Generator(np.random.PCG64(seed))
    return rng.integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_VALUES = odd_constants(256, 3)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, np.uint64(base))
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _block_hashes(block: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(_SPACES[block], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(1 << max(16, int(len(block)).bit_length()))
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[block] * power[: len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``text``, in order, taken in blocks that end between words."""
    data = np.frombuffer(text, np.uint8)
    found, start = [], 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and not _SPACES[data[end]]:
            end += 1
        found.append(_block_hashes(data[start:end]))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


_SHINGLE_MULTIPLIERS = odd_constants(SHINGLE_WORDS, 5)


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of ``text``.

    A text of one to four words is one shingle, its whole word sequence; a text without words,
    or no text, has none.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    if len(hashes) < SHINGLE_WORDS:
        short = (hashes * _SHINGLE_MULTIPLIERS[: len(hashes)]).sum(dtype=np.uint64)
        return mix(np.array([short + np.uint64(len(hashes))], np.uint64))
    n = len(hashes) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for k, multiplier in enumerate(_SHINGLE_MULTIPLIERS):
        total += hashes[k : k + n] * multiplier
    return np.unique(mix(total))


def texts_of(batch: pa.RecordBatch, column: str = "text"):
    """The texts of a batch as UTF-8 bytes (None where null), one at a time."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py()
