"""Equi-joins: co-located joins of bucketed facts and broadcast lookups.

All joins use shared column names, so each key appears once, first in the
output. NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Upper bounds for broadcasting a lookup. A lookup beyond either bound is
#: joined with a shuffled sort-merge join instead.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def colocated_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join, never a broadcast.

    On two tables bucketed alike on the first key, the plan has no exchange:
    bucket ``i`` of one side meets bucket ``i`` of the other in one task.
    """
    return left.join(right.hint("merge"), on, how)


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> bool:
    """Whether ``df`` is provably small enough to ship to every executor.

    Reads at most ``max_rows + 1`` rows and sums the width of their string
    columns, a lower bound of the in-memory size that grows with the data.
    """
    width = F.lit(0)
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            width = width + F.coalesce(F.octet_length(field.name), F.lit(0))
        else:
            width = width + F.lit(8)
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b"))
    rows, size = probe.first()
    return rows <= max_rows and (size or 0) <= max_bytes


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Mapping[str, str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Enrich ``fact`` with attributes of a small lookup ``dim`` joined on ``on``.

    Only the key and the listed attributes are read from the lookup, renamed
    per ``columns`` (old name to new name) so several lookups never collide.
    The lookup is broadcast after its size is checked; a left join keeps
    facts whose key is unknown, with NULL attributes. A repeated lookup key
    multiplies the matching facts, as a join should.
    """
    side = dim.select(on, *[F.col(old).alias(new) for old, new in columns.items()])
    if fits_broadcast(side, max_rows, max_bytes):
        side = F.broadcast(side)
    return fact.join(side, on, how)
