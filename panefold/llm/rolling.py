"""Polynomial hashes of words and shingles, computed for all positions of a text at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PIECE + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_SALTS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
LETTERS_AND_DIGITS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, in ASCII lower case."""
    return text.translate(LETTERS_AND_DIGITS).split() if text else []


def word_hashes(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word of ``words_of(text)``, in order."""
    plain = np.frombuffer(text.translate(LETTERS_AND_DIGITS) if text else b"", np.uint8)
    inside = np.concatenate(([False], plain != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):  # a piece at a time, so that the powers of the base suffice
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE, "right")))
        first = starts[at]
        if ends[at] - first > _PIECE:
            hashes[at] = _long_hash(plain[first:ends[at]])
        else:
            part = _SALTS[plain[first:ends[to - 1]]] * _POWERS[:ends[to - 1] - first]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)))
            hashes[at:to] = (sums[ends[at:to] - first] - sums[starts[at:to] - first]) * _INVERSES[starts[at:to] - first]
        at = to
    return hashes, starts, ends


def _long_hash(word: np.ndarray) -> int:
    total, power = 0, 1
    for at in range(0, len(word), _PIECE):
        part = word[at:at + _PIECE]
        total += power * int(np.sum(_SALTS[part] * _POWERS[:len(part)], dtype=np.uint64))
        power = power * int(_POWERS[_PIECE]) % (1 << 64)
    return total % (1 << 64)


class ByteHashes:
    """Hash of any substring of a text of up to a million bytes."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_SALTS[np.frombuffer(text, np.uint8)] * _POWERS[:self.size], dtype=np.uint64, out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _INVERSES[starts]

    def of_length(self, n: int) -> np.ndarray:
        """Hashes of all substrings of ``n`` bytes, by start."""
        return (self.sums[n:] - self.sums[:-n]) * _INVERSES[:self.size - n + 1]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total ^ words[k:k + n]) * np.uint64(0xFF51AFD7ED558CCD)
        total ^= total >> np.uint64(32)
    return total
