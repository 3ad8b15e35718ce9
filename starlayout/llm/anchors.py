"""Anchors: the few positions at which a long repeated passage must be noticed.

Every run of ``WINDOW`` bytes is represented by the least hash among the
``GRAM``-byte strings in it. Equal runs have equal anchors, and neighbouring
runs mostly share one, so about one number per 35 bytes stands for all runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starlayout.llm.words import mix

WINDOW = 100
GRAM = 32
#: Grams in a run, and the longest stretch of run starts kept as one entry.
SPREAD = WINDOW - GRAM + 1
#: Bits of a gram's hash by which common grams are looked up.
COMMON_BITS = 20
#: Data read at a time, which bounds scratch memory.
PIECE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Set in the rank of common grams, so that any other gram comes first.
_COMMON = np.uint64(1 << 63)


class Stretches(NamedTuple):
    """Neighbouring run starts with one anchor: where they begin and how many.

    ``again`` tells where the anchor occurs more than once, as it does if two of the runs are equal.
    """

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    count: np.ndarray
    again: np.ndarray


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the ``GRAM`` bytes that start at each position."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    x = eights[:n] * _ODD
    for shift in range(8, GRAM, 8):
        x ^= x >> np.uint64(32)
        x += eights[shift : shift + n]
        x *= _ODD
    x ^= x >> np.uint64(29)
    x *= _ODD
    return x >> np.uint64(1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def stretches(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> Stretches:
    """Anchors of all runs inside the rows that ``offsets`` delimit.

    ``common`` flags frequent grams, which are anchors only of runs that hold
    no other gram: a short phrase in many texts then never gathers them all.
    Long data are read in pieces; a stretch cut by that is two entries.
    """
    parts = []
    for low in range(0, max(len(data) - WINDOW + 1, 0), PIECE_BYTES):
        piece = data[low : low + PIECE_BYTES + WINDOW - 1]
        inner = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(piece))]
        found = _piece_stretches(piece, np.concatenate([[0], inner - low, [len(piece)]]), common)
        parts.append(found._replace(start=found.start + low))
    if not parts:
        none = np.zeros(0, np.int64)
        return Stretches(none.view(np.uint64), none.view(np.uint64), none, none, none.astype(bool))
    return Stretches(*map(np.concatenate, zip(*parts, strict=True)))


def _piece_stretches(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> Stretches:
    grams = gram_hashes(data)
    rank = grams | (common[grams >> np.uint64(63 - COMMON_BITS)].astype(np.uint64) * _COMMON)
    least = _sliding_min(rank, SPREAD)
    row_ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    inside = np.arange(WINDOW, WINDOW + len(least)) <= row_ends
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row_ends[1:] != row_ends[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(least)))
    good = inside[start]
    start, count = start[good], count[good]
    parts = -(-count // SPREAD)
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + nth * SPREAD
        count = np.minimum(np.repeat(count, parts) - nth * SPREAD, SPREAD)
    content = mix(run_hash(grams, start) * _ODD + run_hash(grams, start + count - 1) + count.astype(np.uint64))
    return Stretches(least[start] & ~_COMMON, content, start, count, _occurs_again(rank, least, start, count))


def _occurs_again(rank: np.ndarray, least: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Whether a stretch holds two equal anchors; these have no other anchor between them."""
    most = ~_sliding_min(~np.pad(least, SPREAD - 1), SPREAD)
    anchors = np.flatnonzero(rank == most)
    equal = np.concatenate([[0], np.cumsum(rank[anchors[1:]] == rank[anchors[:-1]])])
    first = np.searchsorted(anchors, start)
    last = np.searchsorted(anchors, start + count + SPREAD - 1) - 1
    return equal[last] > equal[first]


def run_hash(grams: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of the ``WINDOW`` bytes from each start, from grams that cover them."""
    x = grams[start]
    for shift in (*range(GRAM, WINDOW - GRAM, GRAM), WINDOW - GRAM):
        x = mix(x * _ODD + grams[start + shift])
    return x
