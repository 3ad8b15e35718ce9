"""When and how matches are played: calendars, shares, modes and sides.

All calendar fields are UTC. Distinct match counts per group are planned as
an aggregation per (group, match) followed by a count per group, so the hot
playlist or map never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.functions.calendar import (
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_month_start,
    utc_week_start,
)
from starlayout.operators.measures import distinct_count
from starlayout.sources.match_tables import read_table
from starlayout.plans.wide import facts, join_player_match

DAILY_MATCHES_BY_PLAYLIST_SQL = """
SELECT CAST(timezone('UTC', completion_date) AS DATE) AS day, playlist_id,
       COUNT(DISTINCT match_id) AS num_matches
FROM matches WHERE completion_date IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_MAP_TREND_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', timezone('UTC', completion_date)) AS DATE) AS week_start,
                  mapid, COUNT(DISTINCT match_id) AS num_matches
           FROM matches WHERE completion_date IS NOT NULL AND mapid IS NOT NULL GROUP BY 1, 2)
SELECT a.week_start, a.mapid, a.num_matches, COALESCE(b.num_matches, 0) AS prev_matches,
       a.num_matches - COALESCE(b.num_matches, 0) AS change
FROM w a LEFT JOIN w b ON b.mapid = a.mapid AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

HOURLY_ACTIVITY_SQL = """
SELECT CAST(isodow(timezone('UTC', completion_date)) AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', completion_date)) AS INTEGER) AS hour,
       COUNT(DISTINCT match_id) AS num_matches
FROM matches WHERE completion_date IS NOT NULL GROUP BY 1, 2
"""

PLAYLIST_SHARE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', timezone('UTC', completion_date)) AS DATE) AS month_start,
                  playlist_id, match_id
           FROM matches WHERE completion_date IS NOT NULL),
t AS (SELECT month_start, COUNT(DISTINCT match_id) AS total FROM m GROUP BY 1)
SELECT m.month_start, m.playlist_id, COUNT(DISTINCT m.match_id) AS num_matches,
       COUNT(DISTINCT m.match_id) / MAX(t.total) AS share
FROM m JOIN t ON t.month_start = m.month_start GROUP BY 1, 2
"""

ABANDONED_MATCHES_BY_PLAYLIST_SQL = """
SELECT playlist_id, COUNT(DISTINCT match_id) AS num_matches,
       COUNT(DISTINCT CASE WHEN is_match_over = false THEN match_id END) AS abandoned,
       COUNT(DISTINCT CASE WHEN is_match_over = false THEN match_id END)
         / COUNT(DISTINCT match_id) AS abandoned_share
FROM matches GROUP BY playlist_id
"""

KILLS_HISTOGRAM_BY_MODE_SQL = """
SELECT m.game_mode,
       CAST(LEAST(FLOOR(d.player_total_kills / 5.0) * 5, 50) AS INTEGER) AS bucket_low,
       COUNT(*) AS player_rows
FROM match_details d JOIN matches m ON m.match_id = d.match_id
WHERE d.player_total_kills IS NOT NULL GROUP BY 1, 2
"""

MAP_SIDE_BALANCE_SQL = """
SELECT m.mapid, d.team_id, COUNT(DISTINCT d.match_id) AS matches,
       COUNT(DISTINCT CASE WHEN d.did_win = 1 THEN d.match_id END) AS wins,
       COUNT(DISTINCT CASE WHEN d.did_win = 1 THEN d.match_id END)
         / COUNT(DISTINCT d.match_id) AS win_rate
FROM match_details d JOIN matches m ON m.match_id = d.match_id
WHERE m.mapid IS NOT NULL AND d.team_id IS NOT NULL GROUP BY 1, 2
"""

NEW_PLAYERS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', first_seen)) AS DATE) AS week_start,
       COUNT(*) AS new_players
FROM (SELECT d.player_gamertag, MIN(m.completion_date) AS first_seen
      FROM match_details d JOIN matches m ON m.match_id = d.match_id
      WHERE d.player_gamertag IS NOT NULL AND m.completion_date IS NOT NULL
      GROUP BY d.player_gamertag) f
GROUP BY 1
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT d.player_gamertag,
                  CAST(date_trunc('week', timezone('UTC', m.completion_date)) AS DATE) AS week
           FROM match_details d JOIN matches m ON m.match_id = d.match_id
           WHERE d.player_gamertag IS NOT NULL AND m.completion_date IS NOT NULL),
c AS (SELECT player_gamertag, MIN(week) AS cohort_week FROM a GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       COUNT(*) AS active_players
FROM a JOIN c ON c.player_gamertag = a.player_gamertag GROUP BY 1, 2
"""


def _completed_matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matches").where(F.col("completion_date").isNotNull())


def daily_matches_by_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matches per UTC day and playlist."""
    days = _completed_matches(spark, folder).select(
        utc_date("completion_date").alias("day"), "playlist_id", "match_id"
    )
    return distinct_count(days, ["day", "playlist_id"], "match_id", "num_matches")


def weekly_counts(matches: DataFrame) -> DataFrame:
    """Distinct matches per (Monday, map) with the previous week's count."""
    weeks = matches.where(
        F.col("completion_date").isNotNull() & F.col("mapid").isNotNull()
    ).select(utc_week_start("completion_date").alias("week_start"), "mapid", "match_id")
    counts = distinct_count(weeks, ["week_start", "mapid"], "match_id", "num_matches")
    previous = counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "mapid",
        F.col("num_matches").alias("prev_matches"),
    )
    joined = counts.join(previous, ["week_start", "mapid"], "left").withColumn(
        "prev_matches", F.coalesce(F.col("prev_matches"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "week_start",
        "mapid",
        "num_matches",
        "prev_matches",
        (F.col("num_matches") - F.col("prev_matches")).alias("change"),
    )


def weekly_map_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per map per week and the change against the previous week."""
    return weekly_counts(read_table(spark, folder, "matches"))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matches by UTC weekday (1 = Monday) and hour."""
    slots = _completed_matches(spark, folder).select(
        utc_day_of_week("completion_date").alias("day_of_week"),
        utc_hour("completion_date").alias("hour"),
        "match_id",
    )
    return distinct_count(slots, ["day_of_week", "hour"], "match_id", "num_matches")


def playlist_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each playlist's share of the month's distinct matches."""
    months = _completed_matches(spark, folder).select(
        utc_month_start("completion_date").alias("month_start"), "playlist_id", "match_id"
    )
    per_playlist = distinct_count(months, ["month_start", "playlist_id"], "match_id", "num_matches")
    per_month = distinct_count(months, ["month_start"], "match_id", "month_matches")
    return per_playlist.join(per_month, "month_start").select(
        "month_start",
        "playlist_id",
        "num_matches",
        (F.col("num_matches") / F.col("month_matches")).alias("share"),
    )


def abandoned_matches_by_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each playlist's matches that were abandoned (is_match_over false)."""
    per_match = (
        read_table(spark, folder, "matches")
        .groupBy("playlist_id", "match_id")
        .agg(F.max((F.col("is_match_over") == F.lit(False)).cast("int")).alias("ab"))
    )
    per_playlist = per_match.groupBy("playlist_id").agg(
        F.count("match_id").alias("num_matches"),
        F.count(F.when((F.col("ab") == 1) & F.col("match_id").isNotNull(), True)).alias("abandoned"),
    )
    return per_playlist.withColumn(
        "abandoned_share", F.try_divide(F.col("abandoned").cast("double"), F.col("num_matches"))
    )


def kills_histogram_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows per game mode in buckets of five kills (50 and above together)."""
    details = read_table(spark, folder, "match_details").where(
        F.col("player_total_kills").isNotNull()
    )
    matches = read_table(spark, folder, "matches").select("match_id", "game_mode")
    bucket = F.least(F.floor(F.col("player_total_kills") / F.lit(5)) * F.lit(5), F.lit(50))
    return (
        details.select("match_id", "player_total_kills")
        .join(matches, "match_id")
        .groupBy("game_mode", bucket.cast("int").alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("player_rows"))
    )


def map_side_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, wins and win rate per map and team side."""
    details = read_table(spark, folder, "match_details").where(F.col("team_id").isNotNull())
    matches = read_table(spark, folder, "matches").where(F.col("mapid").isNotNull())
    per_match = (
        details.select("match_id", "team_id", "did_win")
        .join(matches.select("match_id", "mapid"), "match_id")
        .groupBy("mapid", "team_id", "match_id")
        .agg(F.max((F.col("did_win") == 1).cast("int")).alias("w"))
    )
    per_side = per_match.groupBy("mapid", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("w") == 1, True)).alias("wins"),
    )
    return per_side.withColumn("win_rate", F.col("wins") / F.col("matches"))


def _player_weeks(spark: SparkSession, folder: str) -> DataFrame:
    details, matches, _ = facts(spark, folder)
    return (
        join_player_match(details, matches)
        .where(F.col("player_gamertag").isNotNull() & F.col("completion_date").isNotNull())
        .select("player_gamertag", utc_week_start("completion_date").alias("week"))
    )


def new_players_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Players first seen in each week (by their earliest match)."""
    first = _player_weeks(spark, folder).groupBy("player_gamertag").agg(
        F.min("week").alias("week_start")
    )
    return first.groupBy("week_start").agg(F.count(F.lit(1)).alias("new_players"))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the players first seen in a week, how many play in each later week."""
    # A player has at most one entry per calendar week, so the sets stay small.
    players = _player_weeks(spark, folder).groupBy("player_gamertag").agg(F.collect_set("week").alias("weeks"))
    return (
        players.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset"),
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_players"))
    )
