"""Players who were in two matches at once, a sign of accounts that several people share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayout.functions.calendar import utc_day_number
from starlayout.functions.durations import duration_seconds
from starlayout.functions.text import gamertag_normal_form
from starlayout.plans.quality import MATCH_DURATION_SECONDS_SQL
from starlayout.sources.match_tables import read_table


def match_spans(matches: DataFrame) -> DataFrame:
    """When each match began and ended, by its latest delivery; matches of unknown length are left out."""
    latest = F.max(F.struct("ingested_at", "completion_date", "match_duration")).alias("latest")
    seconds = F.floor(duration_seconds(F.col("latest.match_duration")))
    ended = F.col("latest.completion_date")
    return (
        matches.groupBy("match_id").agg(latest)
        .select("match_id", ended.alias("ended_at"), seconds.alias("seconds"))
        .where("ended_at IS NOT NULL AND seconds >= 1")
        .select(
            "match_id", F.timestamp_micros(F.unix_micros("ended_at") - F.col("seconds") * 1_000_000).alias("started_at"),
            "ended_at",
        )
    )


def overlapping_spans(spans: DataFrame, who: str, what: str) -> DataFrame:
    """The spans of each ``who`` that overlap another of theirs, and how many they overlap.

    Overlaps are the spans begun before this one ended, less those ended by
    the time it began and itself. Both follow from running counts over begins
    and ends in order of time, so no two spans are ever paired. Counts run per
    day and are carried over from day to day: a player with very many spans
    keeps many tasks busy, not one.
    """
    begin, end = (
        F.struct(F.col(at).alias("at"), F.lit(order).alias("begins")) for at, order in (("started_at", 1), ("ended_at", 0))
    )
    events = spans.select(who, what, "started_at", "ended_at", F.explode(F.array(begin, end)).alias("event")).select(
        who, what, "started_at", "ended_at", "event.*", utc_day_number("event.at").alias("day")
    )
    daily = events.groupBy(who, "day").agg(F.sum("begins").alias("begun"), F.sum(1 - F.col("begins")).alias("over"))
    earlier = Window.partitionBy(who).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        who, "day", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_earlier") for n in ("begun", "over")]
    )
    # At the same moment ends come first, so a span that begins as another ends doesn't overlap it.
    so_far = Window.partitionBy(who, "day").orderBy("at", "begins").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({
        "begun": F.sum("begins").over(so_far), "over": F.sum(1 - F.col("begins")).over(so_far)
    }).join(daily, [who, "day"])
    part = F.when(F.col("begins") == 0, F.col("begun") + F.col("begun_earlier")).otherwise(
        -F.col("over") - F.col("over_earlier")
    )
    return (
        counted.groupBy(who, what, "started_at", "ended_at")
        .agg((F.sum(part) - 1).alias("overlaps"))
        .where("overlaps > 0")
    )


def overlapping_player_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's matches that overlap another of their matches, spellings of a name united."""
    details = read_table(spark, folder, "match_details").where("player_gamertag IS NOT NULL")
    players = details.select("match_id", gamertag_normal_form("player_gamertag").alias("player")).distinct()
    spans = players.join(match_spans(read_table(spark, folder, "matches")), "match_id")
    return overlapping_spans(spans, "player", "match_id")


OVERLAPPING_PLAYER_MATCHES_SQL = rf"""
WITH l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY ingested_at DESC,
    completion_date DESC NULLS LAST, match_duration DESC NULLS LAST) AS nth FROM matches) WHERE nth = 1),
s AS (
  SELECT DISTINCT match_duration, CAST(FLOOR(duration_seconds) AS BIGINT) AS seconds
  FROM ({MATCH_DURATION_SECONDS_SQL}) WHERE duration_seconds >= 1),
p AS (
  SELECT DISTINCT match_id, LOWER(REGEXP_REPLACE(NFC_NORMALIZE(player_gamertag), '^\s+|\s+$', '', 'g')) AS player
  FROM match_details WHERE player_gamertag IS NOT NULL),
g AS (
  SELECT player, match_id, completion_date - TO_SECONDS(seconds) AS started_at, completion_date AS ended_at
  FROM p JOIN l USING (match_id) JOIN s USING (match_duration) WHERE completion_date IS NOT NULL)
SELECT a.player, a.match_id, a.started_at, a.ended_at, COUNT(*) AS overlaps
FROM g a JOIN g b ON a.player = b.player AND a.match_id != b.match_id
  AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
"""
