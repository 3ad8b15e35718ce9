"""Forecast of the matches that each playlist will see per hour, to plan game servers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.functions.calendar import utc_hour_number
from starlayout.sources.match_tables import read_table

CUTOFF = dt.datetime(2016, 12, 1, tzinfo=dt.timezone.utc)
HORIZON_HOURS = 28 * 24
#: A playlist's level is its mean over so many hours before the cutoff.
LEVEL_HOURS = 13 * 7 * 24


def hourly_matches(matches: DataFrame) -> DataFrame:
    """Distinct matches per (``playlist_id``, ``hour``), hours counted from 1970 in UTC."""
    known = matches.where("playlist_id IS NOT NULL AND completion_date IS NOT NULL")
    return (
        known.select("playlist_id", utc_hour_number("completion_date").alias("hour"), "match_id")
        .distinct()
        .groupBy("playlist_id", "hour")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def _shares(past: DataFrame, part: Column, parts: int) -> list[float]:
    """How much busier than average each of the ``parts`` of a day or week is, over all playlists."""
    found = dict(past.groupBy(part.cast("int")).agg(F.sum("matches")).collect())
    mean = sum(found.values()) / parts
    return [found.get(nth, 0) / mean for nth in range(parts)]


def load_forecast(hourly: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Expected and actual matches of every playlist in each hour of the four weeks from ``cutoff``.

    The expectation is the playlist's recent level, times how busy the hour of
    the day and the day of the week are over all playlists: single playlists
    have too few matches per hour to show a pattern of their own. Playlists
    without a match before the cutoff have no rows.
    """
    start = int(cutoff.timestamp()) // 3600
    past = hourly.where(F.col("hour") < start)
    first = past.agg(F.min("hour")).first()[0]
    if first is None:
        first = start - 1
        by_hour, by_day = [1.0] * 24, [1.0] * 7
    else:
        by_hour = _shares(past, F.pmod("hour", F.lit(24)), 24)
        by_day = _shares(past, F.pmod(F.floor(F.col("hour") / 24), F.lit(7)), 7)
    span = min(LEVEL_HOURS, start - first)
    recent = F.when(F.col("hour") >= start - span, F.col("matches")).otherwise(0)
    levels = past.groupBy("playlist_id").agg((F.sum(recent) / F.lit(float(span))).alias("level"))
    asked = levels.withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + HORIZON_HOURS - 1)).cast("array<bigint>")))
    busy = F.get(F.array(*map(F.lit, by_hour)), F.pmod("hour", F.lit(24)).cast("int")) * F.get(
        F.array(*map(F.lit, by_day)), F.pmod(F.floor(F.col("hour") / 24), F.lit(7)).cast("int")
    )
    return asked.join(hourly, ["playlist_id", "hour"], "left").select(
        "playlist_id",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        (F.col("level") * busy).alias("expected_matches"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("actual_matches"),
    )


def match_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and actual matches per playlist and hour of the four weeks from December 2016."""
    # Hourly counts are small and read several times.
    return load_forecast(hourly_matches(read_table(spark, folder, "matches")).checkpoint())
