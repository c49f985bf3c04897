"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts at once.

Words are maximal runs of bytes other than space and 0x09-0x0D, after A-Z are
lower-cased; no other character has those bytes in UTF-8. A word's hash is a
polynomial over a random value per byte, read off running sums, so the cost is
a few array operations over the batch and no Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)[_LOWER]
_FACTOR = int(_RANDOM.integers(2**62, 2**63)) | 5
_PLACES = _RANDOM.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)

#: Texts are hashed in blocks of about this many bytes, which bounds the working memory.
BLOCK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts lying end to end in ``data``; where each text's words begin.

    ``bounds`` has the texts' byte offsets, one more than there are texts. So has the second result.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    first[cuts] = solid[cuts]  # texts touch: a text's first byte always begins a word
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_FACTOR, n), out=sums[1:])
    inverse = _powers(pow(_FACTOR, -1, 2**64), n)
    words = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(words ^ (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, size: int):
    """Yield each text's sorted distinct shingle hashes, in order; empty for null and for no words.

    A shingle is ``size`` words in a row; a text with fewer words has its whole word sequence as one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        words, begins = word_hashes(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs += words[k : k + len(runs)] * _PLACES[k]
        runs = mix(runs)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= size:
                one = np.sort(runs[a : b - size + 1])
                yield one[np.concatenate(([True], one[1:] != one[:-1]))]
            elif b > a:
                yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
        at = to
