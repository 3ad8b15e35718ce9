"""Ordered sequences per key (a player's games over time) that split hot keys.

A plain window partitioned by player sends all rows of one player to one
task; a house account holding a large share of all rows would then be
sorted by a single task. These operators split every key's sequence into
chunks (for instance its UTC days), do the ordered work inside each
(key, chunk) in parallel, and stitch the chunks together through a small
table with one row per (key, chunk): its row count, value sum and last
ordering value, prefix-summed over the key's chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_and_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    value: str | None = None,
    pos_col: str = "pos",
    sum_col: str = "prefix",
) -> DataFrame:
    """Add each row's 0-based position within ``by`` and the running sum of ``value``.

    Rows are ordered by ``chunk`` and then ``order``, which must be a total
    order within a (key, chunk). The running sum includes the row itself;
    NULL values add nothing.
    """
    local = Window.partitionBy(*by, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    amount = F.coalesce(F.col(value), F.lit(0)).cast("bigint") if value else F.lit(0).cast("bigint")
    rows = df.withColumn("_amount", amount).withColumn(
        "_local_pos", F.count(F.lit(1)).over(local) - 1
    ).withColumn("_local_sum", F.sum("_amount").over(local))
    chunks = df.withColumn("_amount", amount).groupBy(*by, chunk).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_s")
    )
    earlier = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        *by,
        chunk,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_pos_offset"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_sum_offset"),
    )
    joined = rows.join(offsets, [*by, chunk])
    return joined.withColumn(pos_col, F.col("_pos_offset") + F.col("_local_pos")).withColumn(
        sum_col, F.col("_sum_offset") + F.col("_local_sum")
    ).drop("_amount", "_local_pos", "_local_sum", "_pos_offset", "_sum_offset")


def trailing_window_mean(
    df: DataFrame,
    by: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    value: str,
    size: int,
    mean_col: str,
    count_col: str,
) -> DataFrame:
    """Mean of ``value`` over each row and up to ``size - 1`` rows before it.

    Uses prefix sums: the window sum is ``prefix[i] - prefix[i - size]``,
    looked up with an equi-join on (key, position), which spreads even the
    hottest key over all tasks. ``value`` must be non-NULL.
    """
    ranked = positions_and_prefix_sums(df, by, chunk, order, value, "_pos", "_prefix")
    earlier = ranked.select(
        *by, (F.col("_pos") + F.lit(size)).alias("_pos"), F.col("_prefix").alias("_prefix_before")
    )
    counted = F.least(F.col("_pos") + F.lit(1), F.lit(size))
    return (
        ranked.join(earlier, [*by, "_pos"], "left")
        .withColumn(count_col, counted.cast("int"))
        .withColumn(
            mean_col,
            (F.col("_prefix") - F.coalesce(F.col("_prefix_before"), F.lit(0))).cast("double")
            / F.col(count_col),
        )
        .drop("_pos", "_prefix", "_prefix_before")
    )


def gap_sessions(
    df: DataFrame,
    by: Sequence[str],
    chunk: str,
    time_col: str,
    max_gap_micros: int,
    tie_breakers: Sequence[str] = (),
    session_col: str = "session",
) -> DataFrame:
    """Number each row's session: a new one starts where the gap exceeds the limit.

    Rows are ordered by ``time_col`` then ``tie_breakers``, which together
    must order the rows of a key totally, so both passes see one order.

    The previous time of the first row of a chunk is the latest time of the
    key's previous chunk, taken from the per-chunk table. Session numbers
    are a running count of session starts (chunked prefix sum).
    """
    micros = F.unix_micros(F.col(time_col))
    order = [F.col(time_col), *[F.col(c) for c in tie_breakers]]
    local = Window.partitionBy(*by, chunk).orderBy(*order)
    with_prev = df.withColumn("_prev_local", F.lag(micros).over(local))
    last_per_chunk = df.groupBy(*by, chunk).agg(F.max(micros).alias("_last"))
    chunk_order = Window.partitionBy(*by).orderBy(chunk)
    previous_chunk = last_per_chunk.select(
        *by, chunk, F.lag("_last").over(chunk_order).alias("_prev_chunk")
    )
    flagged = with_prev.join(previous_chunk, [*by, chunk]).withColumn(
        "_prev", F.coalesce(F.col("_prev_local"), F.col("_prev_chunk"))
    ).withColumn(
        "_starts",
        (F.col("_prev").isNull() | ((micros - F.col("_prev")) > F.lit(max_gap_micros))).cast("int"),
    ).drop("_prev_local", "_prev_chunk", "_prev")
    numbered = positions_and_prefix_sums(
        flagged, by, chunk, order, "_starts", "_pos", session_col
    )
    return numbered.drop("_starts", "_pos")
