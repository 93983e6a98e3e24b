"""Sets of word shingles as 64-bit hashes, worked out for many texts at once with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE, _TEXTS = 0x9E3779B97F4A7C15, np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, another for each seed."""
    x = x ^ np.uint64(seed * 0x2545F4914F6CDD1D % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)])) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the last byte of every word, and where each text's words begin and end.

    Capitals A to Z count as small letters.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    powers, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_TEXTS[data] * powers[:len(data)], dtype=np.uint64)])
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    first, last = edges[::2], edges[1::2]
    words = mixed((sums[last] - sums[first]) * inverse[first])
    return words, data[last - 1], np.searchsorted(first, np.cumsum([0] + [len(t) + 1 for t in texts]))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words.

    Capitals A to Z count as small letters. A shorter text is one shingle; a text
    without words has none.
    """
    words, _, cuts = hashed_words(texts)

    def join(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full_like(parts[0], len(parts))
        for part in parts:
            total = mixed(total + part) * np.uint64(_BASE)
        return total

    runs = join([words[i:len(words) - width + 1 + i] for i in range(width)]) if len(words) >= width else words[:0]
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        out.append(np.unique(runs[a:b - width + 1]) if b - a >= width else join([words[i:i + 1] for i in range(a, b)]) if b > a else words[:0])
    return out
