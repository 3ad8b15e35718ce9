"""Words of whole text columns as 64-bit hashes, by NumPy over Arrow's buffers.

No Python string is made per word. Text is read in blocks that end between
words, so scratch memory is bounded; what is kept is one number per word.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACE = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet(NamedTuple):
    """How bytes form words: a word is a run of bytes of one non-zero kind."""

    kinds: np.ndarray
    values: np.ndarray


def _alphabet(fold_case: bool, split_symbols: bool) -> Alphabet:
    kinds = np.ones(256, dtype=np.uint8)
    values = mix(np.arange(1, 257, dtype=np.uint64))
    for byte in range(128):
        if split_symbols and not chr(byte).isalnum():
            kinds[byte] = 2
        if fold_case and chr(byte).isupper():
            values[byte] = values[byte + 32]
    kinds[list(_SPACE)] = 0
    return Alphabet(kinds, values)


#: Words between ASCII white space, as written.
PLAIN = _alphabet(fold_case=False, split_symbols=False)
#: The same words with A to Z in lower case.
LOWERED = _alphabet(fold_case=True, split_symbols=False)
#: Lower-cased words, with runs of symbols as words of their own.
FOLDED = _alphabet(fold_case=True, split_symbols=True)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, alphabet: Alphabet = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each row's words begin (one more entry than rows)."""
    data, offsets = text_bytes(column)
    first = np.zeros(len(offsets), np.int64)
    hashes: list[np.ndarray] = []
    done, low = 0, 0
    while low < len(data):
        high = _word_gap(data, low + BLOCK_BYTES, alphabet)
        rows = slice(*np.searchsorted(offsets, [low, high]))
        found, starts = _hash_block(data[low:high], offsets[rows] - low, alphabet)
        first[rows] = done + np.searchsorted(starts, offsets[rows] - low)
        hashes.append(found)
        done, low = done + len(found), high
    first[np.searchsorted(offsets, len(data)) :] = done
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), first


def _word_gap(data: np.ndarray, at: int, alphabet: Alphabet) -> int:
    """The first position from ``at`` on that lies outside words."""
    while at < len(data):
        gaps = np.flatnonzero(alphabet.kinds[data[at : at + 4096]] == 0)
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)


def _hash_block(
    data: np.ndarray, row_starts: np.ndarray, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    kinds = np.zeros(len(data) + 2, np.uint8)
    kinds[1:-1] = alphabet.kinds[data]
    cut = kinds[1:] != kinds[:-1]
    cut[row_starts] = True
    starts = np.flatnonzero(cut & (kinds[1:] != 0))
    ends = np.flatnonzero(cut & (kinds[:-1] != 0))
    size = max(BLOCK_BYTES + 4096, 1 << len(data).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.values[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts


def shingles(
    column: pa.Array, length: int, alphabet: Alphabet = PLAIN
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, and where each text's begin.

    A text with fewer words is a single run; one without words has none.
    """
    words, first = word_hashes(column, alphabet)
    counts = np.diff(first)
    missing = np.where((counts > 0) & (counts < length), length - counts, 0)
    if missing.any():
        moved = np.concatenate([[0], np.cumsum(missing)])
        padded = np.zeros(len(words) + moved[-1], np.uint64)
        padded[np.arange(len(words)) + np.repeat(moved[:-1], counts)] = words
        words, first, counts = padded, first + moved, counts + missing
    runs = np.maximum(counts - length + 1, 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], runs)
    hashes = np.zeros(len(start), np.uint64)
    for nth in range(length):
        hashes = hashes * np.uint64(_BASE) + words[start + nth]
    return mix(hashes), out


def distinct_per_row(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct hashes, cut to 48 bits, with their row and count, in order.

    Takes up to 65,536 rows, more than a slice of a batch holds.
    """
    if len(first) > 1 << 16:
        raise ValueError("too many rows for one call")
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((rows << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64), counts
