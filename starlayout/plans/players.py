"""Per-player and per-match statistics from the player rows.

Counts of distinct games are planned as two aggregations, first per
(player, match) and then per player, so a house account holding a large
share of all rows is spread over many tasks in the first step and reduced
map-side in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.functions.text import fold_name
from starlayout.operators.joins import lookup
from starlayout.operators.measures import top_n_per_group
from starlayout.sources.match_tables import read_table
from starlayout.plans.wide import facts, join_player_match

#: Order that picks the current version of a player's stat line: latest
#: ingestion first, then the larger stats; NULL is lowest everywhere.
LATEST_ORDER = [
    "ingested_at",
    "player_total_kills",
    "player_total_deaths",
    "player_total_assists",
    "did_win",
    "team_id",
]
DETAIL_COLUMNS = [
    "match_id",
    "player_gamertag",
    "player_total_kills",
    "player_total_deaths",
    "player_total_assists",
    "team_id",
    "did_win",
    "ingested_at",
]

PLAYER_CAREER_STATS_SQL = """
SELECT player_gamertag, COUNT(DISTINCT match_id) AS games,
       CAST(SUM(player_total_kills) AS BIGINT) AS kills,
       CAST(SUM(player_total_deaths) AS BIGINT) AS deaths,
       CAST(SUM(player_total_assists) AS BIGINT) AS assists,
       CAST(SUM(did_win) AS BIGINT) AS wins,
       CASE WHEN SUM(player_total_deaths) = 0 THEN NULL
            ELSE CAST(SUM(player_total_kills) AS DOUBLE) / SUM(player_total_deaths) END AS kd_ratio
FROM match_details WHERE player_gamertag IS NOT NULL GROUP BY player_gamertag
"""

AVG_KILLS_ALL_GAMES_SQL = """
SELECT player_gamertag, COUNT(DISTINCT match_id) AS games, AVG(player_total_kills) AS avg_kills
FROM (SELECT DISTINCT d.match_id, d.player_gamertag, d.player_total_kills
      FROM match_details d JOIN matches m ON m.match_id = d.match_id
      WHERE d.player_gamertag IS NOT NULL) t
GROUP BY player_gamertag
"""

PLAYER_FIRST_LAST_MATCH_SQL = """
SELECT d.player_gamertag, COUNT(DISTINCT d.match_id) AS games,
       MIN(m.completion_date) AS first_match_at, MAX(m.completion_date) AS last_match_at
FROM match_details d JOIN matches m ON m.match_id = d.match_id
WHERE d.player_gamertag IS NOT NULL GROUP BY d.player_gamertag
"""

LATEST_MATCH_DETAILS_SQL = """
SELECT match_id, player_gamertag, player_total_kills, player_total_deaths, player_total_assists,
       team_id, did_win, ingested_at
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY match_id, player_gamertag
        ORDER BY ingested_at DESC NULLS LAST, player_total_kills DESC NULLS LAST,
                 player_total_deaths DESC NULLS LAST, player_total_assists DESC NULLS LAST,
                 did_win DESC NULLS LAST, team_id DESC NULLS LAST) AS rn
      FROM match_details WHERE player_gamertag IS NOT NULL) t
WHERE rn = 1
"""

TOP_PLAYERS_PER_MAP_SQL = """
SELECT mapid, CAST(rank AS INTEGER) AS rank, player_gamertag, total_kills FROM (
  SELECT mapid, player_gamertag, total_kills,
         ROW_NUMBER() OVER (PARTITION BY mapid ORDER BY total_kills DESC, player_gamertag) AS rank
  FROM (SELECT m.mapid, d.player_gamertag, CAST(SUM(d.player_total_kills) AS BIGINT) AS total_kills
        FROM match_details d JOIN matches m ON m.match_id = d.match_id
        WHERE m.mapid IS NOT NULL AND d.player_gamertag IS NOT NULL
          AND d.player_total_kills IS NOT NULL
        GROUP BY m.mapid, d.player_gamertag) s) r
WHERE rank <= 3
"""

MATCH_SCOREBOARD_SQL = """
WITH d AS (SELECT * FROM match_details
           WHERE match_id IN (SELECT match_id FROM matches)),
top AS (SELECT match_id, player_gamertag, player_total_kills,
               ROW_NUMBER() OVER (PARTITION BY match_id
                                  ORDER BY player_total_kills DESC, player_gamertag) AS rn
        FROM d WHERE player_gamertag IS NOT NULL AND player_total_kills IS NOT NULL)
SELECT a.match_id, a.players, a.total_kills, t.player_gamertag AS top_player,
       t.player_total_kills AS top_kills
FROM (SELECT match_id, COUNT(DISTINCT player_gamertag) AS players,
             CAST(SUM(player_total_kills) AS BIGINT) AS total_kills
      FROM d GROUP BY match_id) a
LEFT JOIN top t ON t.match_id = a.match_id AND t.rn = 1
"""

TEAM_RESULTS_SQL = """
SELECT match_id, team_id, COUNT(DISTINCT player_gamertag) AS players,
       CAST(SUM(player_total_kills) AS BIGINT) AS kills,
       CAST(SUM(player_total_deaths) AS BIGINT) AS deaths,
       MAX(CASE WHEN did_win = 1 THEN 1 WHEN did_win IS NULL THEN NULL ELSE 0 END) = 1 AS won
FROM match_details WHERE team_id IS NOT NULL GROUP BY match_id, team_id
"""


def career_totals(details: DataFrame) -> DataFrame:
    """Games, kill/death/assist/win sums and kill-to-death ratio per player."""
    per_game = (
        details.where(F.col("player_gamertag").isNotNull())
        .groupBy("player_gamertag", "match_id")
        .agg(
            F.sum("player_total_kills").alias("k"),
            F.sum("player_total_deaths").alias("d"),
            F.sum("player_total_assists").alias("a"),
            F.sum("did_win").alias("w"),
        )
    )
    totals = per_game.groupBy("player_gamertag").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("k").cast("bigint").alias("kills"),
        F.sum("d").cast("bigint").alias("deaths"),
        F.sum("a").cast("bigint").alias("assists"),
        F.sum("w").cast("bigint").alias("wins"),
    )
    return totals.withColumn(
        "kd_ratio", F.try_divide(F.col("kills").cast("double"), F.col("deaths"))
    )


def player_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Career totals per player over all stored player rows, copies included."""
    return career_totals(read_table(spark, folder, "match_details"))


def avg_kills_all_games(spark: SparkSession, folder: str) -> DataFrame:
    """Average kills per game over every game a player appears in."""
    details, matches, _ = facts(spark, folder)
    triples = (
        join_player_match(details, matches)
        .where(F.col("player_gamertag").isNotNull())
        .select("match_id", "player_gamertag", "player_total_kills")
        .distinct()
    )
    per_game = triples.groupBy("player_gamertag", "match_id").agg(
        F.sum("player_total_kills").alias("s"), F.count("player_total_kills").alias("c")
    )
    return per_game.groupBy("player_gamertag").agg(
        F.count(F.lit(1)).alias("games"),
        F.try_divide(F.sum("s").cast("double"), F.sum("c")).alias("avg_kills"),
    )


def player_first_last_match(spark: SparkSession, folder: str) -> DataFrame:
    """First and last match time and number of games per player."""
    details, matches, _ = facts(spark, folder)
    per_game = (
        join_player_match(details, matches)
        .where(F.col("player_gamertag").isNotNull())
        .groupBy("player_gamertag", "match_id")
        .agg(F.min("completion_date").alias("f"), F.max("completion_date").alias("l"))
    )
    return per_game.groupBy("player_gamertag").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("f").alias("first_match_at"),
        F.max("l").alias("last_match_at"),
    )


def latest_versions(details: DataFrame) -> DataFrame:
    """One current stat line per (match, player): the latest ingested version.

    A struct compares field by field with NULL lowest, so the maximum of
    (ingested_at, kills, deaths, assists, did_win, team_id) is the winning
    row; rows still tied are equal in every column. Planned as a hash
    aggregate with a map-side step.
    """
    best = (
        details.where(F.col("player_gamertag").isNotNull())
        .groupBy("match_id", "player_gamertag")
        .agg(F.max(F.struct(*LATEST_ORDER)).alias("best"))
    )
    return best.select(
        *[F.col(c) if c in ("match_id", "player_gamertag") else F.col(f"best.{c}") for c in DETAIL_COLUMNS]
    )


def latest_match_details(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently ingested stat line per player and match."""
    return latest_versions(read_table(spark, folder, "match_details"))


def top_players_per_map(spark: SparkSession, folder: str) -> DataFrame:
    """The three players with the most kills on each map."""
    details, matches, _ = facts(spark, folder)
    totals = (
        join_player_match(details, matches)
        .where(
            F.col("mapid").isNotNull()
            & F.col("player_gamertag").isNotNull()
            & F.col("player_total_kills").isNotNull()
        )
        .groupBy("mapid", "player_gamertag")
        .agg(F.sum("player_total_kills").cast("bigint").alias("total_kills"))
    )
    best = top_n_per_group(
        totals,
        ["mapid"],
        [F.col("total_kills").desc(), F.col("player_gamertag").asc()],
        3,
        salt=F.xxhash64("player_gamertag"),
    )
    return best.select("mapid", F.col("rank").cast("int"), "player_gamertag", "total_kills")


def match_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Players, total kills and top killer per match."""
    details, matches, _ = facts(spark, folder)
    rows = details.join(matches.select("match_id"), "match_id", "left_semi")
    per_player = rows.groupBy("match_id", "player_gamertag").agg(
        F.sum("player_total_kills").alias("s"), F.max("player_total_kills").alias("best")
    )
    eligible = F.col("player_gamertag").isNotNull() & F.col("best").isNotNull()
    per_match = per_player.groupBy("match_id").agg(
        F.count("player_gamertag").alias("players"),
        F.sum("s").cast("bigint").alias("total_kills"),
        F.min(
            F.when(eligible, F.struct((-F.col("best").cast("bigint")).alias("neg"), "player_gamertag"))
        ).alias("top"),
    )
    return per_match.select(
        "match_id",
        "players",
        "total_kills",
        F.col("top.player_gamertag").alias("top_player"),
        (-F.col("top.neg")).cast("int").alias("top_kills"),
    )


def team_results(spark: SparkSession, folder: str) -> DataFrame:
    """Players, kills, deaths and result per match and team."""
    details = read_table(spark, folder, "match_details").where(F.col("team_id").isNotNull())
    per_player = details.groupBy("match_id", "team_id", "player_gamertag").agg(
        F.sum("player_total_kills").alias("k"),
        F.sum("player_total_deaths").alias("d"),
        F.max((F.col("did_win") == 1).cast("int")).alias("w"),
    )
    return per_player.groupBy("match_id", "team_id").agg(
        F.count("player_gamertag").alias("players"),
        F.sum("k").cast("bigint").alias("kills"),
        F.sum("d").cast("bigint").alias("deaths"),
        (F.max("w") == 1).alias("won"),
    )


MAP_WIN_RATE_BY_TEAM_SIZE_SQL = """
WITH lines AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY match_id, player_gamertag
      ORDER BY ingested_at DESC NULLS LAST, player_total_kills DESC NULLS LAST,
               player_total_deaths DESC NULLS LAST, player_total_assists DESC NULLS LAST,
               did_win DESC NULLS LAST, team_id DESC NULLS LAST) AS rn
    FROM match_details WHERE player_gamertag IS NOT NULL) t
  WHERE rn = 1 AND team_id IS NOT NULL AND did_win IN (0, 1)),
teams AS (SELECT match_id, team_id, COUNT(*) AS team_size, MAX(did_win) AS won
          FROM lines GROUP BY match_id, team_id),
maps AS (SELECT match_id, mapid FROM (
           SELECT match_id, mapid, ROW_NUMBER() OVER (
             PARTITION BY match_id ORDER BY ingested_at, mapid NULLS FIRST) AS rn
           FROM matches) m WHERE rn = 1)
SELECT m.mapid, t.team_size, COUNT(*) AS team_games, CAST(SUM(t.won) AS BIGINT) AS wins,
       SUM(t.won) / COUNT(*) AS win_rate
FROM teams t JOIN maps m ON m.match_id = t.match_id
GROUP BY m.mapid, t.team_size
"""


def map_of_match(matches: DataFrame) -> DataFrame:
    """One map per match: the map of its earliest delivery (NULL first on ties)."""
    first = matches.groupBy("match_id").agg(F.min(F.struct("ingested_at", "mapid")).alias("first"))
    return first.select("match_id", F.col("first.mapid").alias("mapid"))


def map_win_rate_by_team_size(spark: SparkSession, folder: str) -> DataFrame:
    """How often a team of each size wins on each map, from current stat lines.

    Team sizes come from the current stat line per player and match; both
    sides are reduced per match before they meet, so the join is between
    one row per team and one row per match.
    """
    lines = latest_versions(read_table(spark, folder, "match_details")).where(
        F.col("team_id").isNotNull() & F.col("did_win").isin(0, 1)
    )
    teams = lines.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("team_size"), F.max("did_win").alias("won")
    )
    maps = map_of_match(read_table(spark, folder, "matches"))
    return (
        teams.join(maps, "match_id")
        .groupBy("mapid", "team_size")
        .agg(
            F.count(F.lit(1)).alias("team_games"),
            F.sum("won").cast("bigint").alias("wins"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("team_games"))
    )


#: A stat line stands out if its kills exceed the median by so many median deviations.
OUTLIER_DEVIATIONS = 5

KILL_OUTLIERS_BY_MODE_SQL = r"""
WITH lines AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY match_id, player_gamertag
      ORDER BY ingested_at DESC NULLS LAST, player_total_kills DESC NULLS LAST,
               player_total_deaths DESC NULLS LAST, player_total_assists DESC NULLS LAST,
               did_win DESC NULLS LAST, team_id DESC NULLS LAST) AS rn
    FROM match_details WHERE player_gamertag IS NOT NULL) t
  WHERE rn = 1 AND player_total_kills >= 0),
modes AS (SELECT DISTINCT match_id, lower(regexp_replace(game_mode, '^\s+|\s+$', '', 'g')) AS game_mode
          FROM matches WHERE game_mode IS NOT NULL),
played AS (SELECT l.match_id, l.player_gamertag, m.game_mode, l.player_total_kills AS kills
           FROM lines l JOIN modes m ON m.match_id = l.match_id),
medians AS (SELECT game_mode, median(kills) AS mode_median FROM played GROUP BY 1),
spreads AS (SELECT p.game_mode, mode_median, median(abs(kills - mode_median)) AS mode_mad
            FROM played p JOIN medians d ON d.game_mode = p.game_mode GROUP BY 1, 2)
SELECT match_id, player_gamertag, p.game_mode, kills, mode_median, mode_mad
FROM played p JOIN spreads s ON s.game_mode = p.game_mode
WHERE mode_mad > 0 AND kills > mode_median + 5 * mode_mad
"""


def kill_outliers(lines: DataFrame, deviations: int = OUTLIER_DEVIATIONS) -> DataFrame:
    """(``game_mode``, ``kills``) rows with far more kills than is usual in their mode.

    Medians come from a count per mode and number of kills, a table that stays
    small however many lines there are. Modes without spread have no outliers.
    """
    counts = lines.groupBy("game_mode", "kills").agg(F.count(F.lit(1)).alias("n"))
    medians = counts.groupBy("game_mode").agg(F.percentile("kills", F.lit(0.5), F.col("n")).alias("mode_median"))
    distance = F.abs(F.col("kills") - F.col("mode_median"))
    spreads = (
        counts.join(medians, "game_mode")
        .groupBy("game_mode", "mode_median")
        .agg(F.percentile(distance, F.lit(0.5), F.col("n")).alias("mode_mad"))
        .where("mode_mad > 0")
    )
    usual = lookup(lines, spreads, "game_mode", {"mode_median": "mode_median", "mode_mad": "mode_mad"}, "inner")
    return usual.where(F.col("kills") > F.col("mode_median") + deviations * F.col("mode_mad"))


def kill_outliers_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Current stat lines with far more kills than is usual in their game mode, to spot cheating."""
    details, matches, _ = facts(spark, folder)
    modes = matches.where("game_mode IS NOT NULL").select("match_id", fold_name(F.col("game_mode")).alias("game_mode"))
    lines = latest_versions(details).where("player_total_kills >= 0")
    played = lines.select("match_id", "player_gamertag", F.col("player_total_kills").alias("kills"))
    return kill_outliers(played.join(modes.distinct(), "match_id")).select(
        "match_id", "player_gamertag", "game_mode", "kills", "mode_median", "mode_mad"
    )
