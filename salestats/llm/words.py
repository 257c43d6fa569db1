"""Vectorised words, word hashes and shingles of many texts at once.

Texts are handled as UTF-8 bytes.  A translation table turns every separator
into a space (and folds A-Z if wanted), so one scan over the joined bytes finds
all words.  A word's hash is a polynomial of its bytes modulo 2**64, mixed
afterwards; equal hashes are taken as equal words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def separator_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Byte translation that maps separators to a space and A-Z to a-z."""
    table = bytearray(range(256))
    if fold_case:
        table[65:91] = range(97, 123)
    for byte in separators:
        table[byte] = 32
    return bytes(table)


#: Words are runs without white space.
SPACED = separator_table(SPACES)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of several texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    bounds: np.ndarray


class Places(NamedTuple):
    """Where each word of :class:`Words` begins and ends in ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; one table is kept for usual lengths."""
    size = max(length, CHUNK_BYTES + (1 << 16))
    if size not in _powers:
        pair = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        if size > CHUNK_BYTES + (1 << 16):
            return pair[0], pair[1]
        _powers[size] = (pair[0], pair[1])
    return _powers[size]


def _chunk_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.empty(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    np.not_equal(data, 32, out=inside[1:-1].view(bool))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_table(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def located_words(texts: list[bytes | None], table: bytes = SPACED) -> tuple[Words, Places]:
    """Hashes and places of all words, in the texts joined by one byte each."""
    lengths = np.array([len(t) + 1 if t else 1 for t in texts], np.int64)
    joined = b" ".join(t or b"" for t in texts)
    data = joined.translate(table)
    found, at = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        starts, ends, hashes = _chunk_words(np.frombuffer(data, np.uint8, end - at, at))
        found.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = (np.concatenate(part) for part in zip(*found))
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return Words(hashes, np.searchsorted(starts, edges)), Places(joined, starts, ends)


def hash_words(texts: list[bytes | None], table: bytes = SPACED) -> Words:
    """Hashes of all words of the texts, in order.  A null text has no words."""
    return located_words(texts, table)[0]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` neighbouring words, by its first word."""
    count = max(0, len(words) - width + 1)
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = mixed(out + words[k:k + count])
    return out


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    shingles = shingle_hashes(words.hashes, width)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= width:
            found = np.sort(shingles[a:b - width + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            out.append(shingle_hashes(words.hashes[a:b], int(b - a)) if b > a else np.empty(0, np.uint64))
    return out
