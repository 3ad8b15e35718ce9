"""Text fingerprints by consistent weighted sampling.

A text is a bag of two-word terms. For every sample, each term draws gamma
values that depend on the term alone, and the term that comes first at its
weight is kept. Two texts keep the same one with a probability equal to their
generalised Jaccard similarity: shared weight over joint weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from starlayout.llm.tables import slices
from starlayout.llm.words import distinct_per_row, mix, shingles

TERM_WORDS = 2
SAMPLES = 64
#: Small slices keep a round of sampling inside the processor's cache.
SAMPLE_BYTES = 256 << 10
_STEPS = 4096


def _gamma_quantiles() -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(_STEPS) + 0.5) / _STEPS, 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


_RATE = _gamma_quantiles()
_LOG_START = np.log(_RATE)
_SHIFT = ((np.arange(_STEPS) + 0.5) / _STEPS).astype(np.float32)
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def samples(keys: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """The first arrival of every sample, one row of ``SAMPLES`` numbers per bag.

    An arrival time is fixed by the term and its quantised weight, so equal
    numbers mean the same sample. Rows of empty bags are infinite.
    """
    out = np.full((n_rows, SAMPLES), np.inf, np.float32)
    if not len(keys):
        return out
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    heavy = np.flatnonzero(weights > 1)
    log_weight = np.log(weights[heavy]).astype(np.float32)
    low = np.uint64(_STEPS - 1)
    for nth, seed in enumerate(_SEEDS):
        draw = keys * seed
        rate = _RATE[draw >> np.uint64(52)]
        shift = _SHIFT[(draw >> np.uint64(40)) & low]
        arrival = _LOG_START[(draw >> np.uint64(28)) & low] + rate * (shift - 1)
        arrival[heavy] -= rate[heavy] * np.floor(log_weight / rate[heavy] + shift[heavy])
        out[rows[starts], nth] = np.minimum.reduceat(arrival, starts)
    return out


@F.arrow_udf(StringType())
def _fingerprint(column: pa.Array) -> pa.Array:
    out: list[str] = []
    for part in slices([pa.RecordBatch.from_arrays([column], names=["text"])], "text", SAMPLE_BYTES):
        keys, rows, counts = distinct_per_row(*shingles(part.column(0), TERM_WORDS))
        kept = samples(keys, rows, counts, len(part)).view(np.uint32).astype(np.uint64)
        out += [row.tobytes().hex() for row in (mix(kept) >> np.uint64(48)).astype(">u2")]
    return pa.array(out, pa.string())


def fingerprint(text: str | Column) -> Column:
    """A text's fingerprint, four hex digits for each of its 64 samples.

    Equal texts have equal fingerprints. Texts without words, null included,
    share one; a text of one word has that word as its only term.
    """
    return _fingerprint(F.col(text) if isinstance(text, str) else text)


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (
        np.frombuffer("".join(side.to_pylist()).encode(), np.uint32).reshape(len(side), SAMPLES)
        for side in (a, b)
    )
    return pa.array((x == y).mean(axis=1))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal samples, which estimates the similarity of two texts (0 to 1)."""
    return _likeness(*(F.col(side) if isinstance(side, str) else side for side in (a, b)))
