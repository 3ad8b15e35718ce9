"""Each player's games over time: sessions, running kill totals, recent form.

Ordered per-player work is split into (player, UTC hour) chunks by the
operators in ``starlayout.operators.sequences``, so a player who plays all
the time never forces more than one hour of their history through one task;
the per-chunk table that stitches the hours together holds at most one row
per hour a player played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayout.functions.calendar import utc_hour_number
from starlayout.operators.sequences import (
    gap_sessions,
    positions_and_prefix_sums,
    trailing_window_mean,
)
from starlayout.plans.players import latest_versions
from starlayout.plans.wide import facts, join_player_match

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
FORM_WINDOW = 10

PLAYER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT d.player_gamertag, d.match_id, m.completion_date
           FROM match_details d JOIN matches m ON m.match_id = d.match_id
           WHERE d.player_gamertag IS NOT NULL AND m.completion_date IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(completion_date) OVER w IS NULL
                       OR epoch_us(completion_date) - epoch_us(LAG(completion_date) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS starts
      FROM t WINDOW w AS (PARTITION BY player_gamertag ORDER BY completion_date)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY player_gamertag ORDER BY completion_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM f)
SELECT player_gamertag, MIN(completion_date) AS session_start, MAX(completion_date) AS session_end,
       COUNT(*) AS matches
FROM s GROUP BY player_gamertag, session
"""

CUMULATIVE_KILLS_SQL = """
WITH j AS (SELECT d.match_id, d.player_gamertag, m.completion_date, d.player_total_kills
           FROM match_details d JOIN matches m ON m.match_id = d.match_id
           WHERE d.player_gamertag IS NOT NULL AND m.completion_date IS NOT NULL)
SELECT match_id, player_gamertag, completion_date, player_total_kills,
       CAST(COALESCE(SUM(player_total_kills) OVER (
         PARTITION BY player_gamertag ORDER BY completion_date, match_id
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_kills
FROM j
"""

ROLLING_KILL_FORM_SQL = """
WITH t AS (SELECT DISTINCT d.player_gamertag, d.match_id, m.completion_date, d.player_total_kills
           FROM match_details d JOIN matches m ON m.match_id = d.match_id
           WHERE d.player_gamertag IS NOT NULL AND m.completion_date IS NOT NULL
             AND d.player_total_kills IS NOT NULL)
SELECT player_gamertag, match_id, completion_date, player_total_kills,
       AVG(player_total_kills) OVER w AS form, CAST(COUNT(*) OVER w AS INTEGER) AS games_in_window
FROM t WINDOW w AS (PARTITION BY player_gamertag ORDER BY completion_date, match_id, player_total_kills
                    ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def _player_games(spark: SparkSession, folder: str) -> DataFrame:
    details, matches, _ = facts(spark, folder)
    return join_player_match(details, matches).where(
        F.col("player_gamertag").isNotNull() & F.col("completion_date").isNotNull()
    )


def sessions_of(games: DataFrame, max_gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Play sessions from distinct (player, match, completion time) triples."""
    triples = games.select("player_gamertag", "match_id", "completion_date").distinct()
    chunked = triples.withColumn("_hour", utc_hour_number("completion_date"))
    numbered = gap_sessions(
        chunked, ["player_gamertag"], "_hour", "completion_date", max_gap_micros, ["match_id"]
    )
    return numbered.groupBy("player_gamertag", "session").agg(
        F.min("completion_date").alias("session_start"),
        F.max("completion_date").alias("session_end"),
        F.count(F.lit(1)).alias("matches"),
    ).drop("session")


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's play sessions, split at gaps of more than 30 minutes."""
    return sessions_of(_player_games(spark, folder))


def running_kills(games: DataFrame) -> DataFrame:
    """Per joined row, the player's kills up to and including its (time, match)."""
    per_step = games.groupBy("player_gamertag", "completion_date", "match_id").agg(
        F.sum("player_total_kills").alias("step_kills")
    )
    chunked = per_step.withColumn("_hour", utc_hour_number("completion_date"))
    totals = positions_and_prefix_sums(
        chunked,
        ["player_gamertag"],
        "_hour",
        [F.col("completion_date"), F.col("match_id")],
        "step_kills",
        "_pos",
        "running_kills",
    ).select("player_gamertag", "completion_date", "match_id", "running_kills")
    return games.join(totals, ["player_gamertag", "completion_date", "match_id"]).select(
        "match_id",
        "player_gamertag",
        "completion_date",
        "player_total_kills",
        F.col("running_kills").cast("bigint"),
    )


def cumulative_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each player's kills over time, one row per player row."""
    return running_kills(_player_games(spark, folder))


def recent_form(games: DataFrame, size: int = FORM_WINDOW) -> DataFrame:
    """Mean kills over each game and the player's up to ``size - 1`` games before it."""
    tuples = (
        games.where(F.col("player_total_kills").isNotNull())
        .select("player_gamertag", "match_id", "completion_date", "player_total_kills")
        .distinct()
        .withColumn("_hour", utc_hour_number("completion_date"))
    )
    form = trailing_window_mean(
        tuples,
        ["player_gamertag"],
        "_hour",
        [F.col("completion_date"), F.col("match_id"), F.col("player_total_kills")],
        "player_total_kills",
        size,
        "form",
        "games_in_window",
    )
    return form.select(
        "player_gamertag",
        "match_id",
        "completion_date",
        "player_total_kills",
        "form",
        "games_in_window",
    )


def rolling_kill_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's average kills over their last ten games, at every game."""
    return recent_form(_player_games(spark, folder))


PLAYER_WIN_STREAKS_SQL = """
WITH lines AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY match_id, player_gamertag
      ORDER BY ingested_at DESC NULLS LAST, player_total_kills DESC NULLS LAST,
               player_total_deaths DESC NULLS LAST, player_total_assists DESC NULLS LAST,
               did_win DESC NULLS LAST, team_id DESC NULLS LAST) AS rn
    FROM match_details WHERE player_gamertag IS NOT NULL) t WHERE rn = 1),
times AS (SELECT match_id, MIN(completion_date) AS t FROM matches GROUP BY match_id),
games AS (
  SELECT l.player_gamertag, l.match_id, s.t, l.did_win,
         SUM(CASE WHEN l.did_win = 1 THEN 0 ELSE 1 END) OVER (
           PARTITION BY l.player_gamertag ORDER BY s.t, l.match_id) AS losses
  FROM lines l JOIN times s ON s.match_id = l.match_id
  WHERE l.did_win IS NOT NULL AND s.t IS NOT NULL),
runs AS (
  SELECT player_gamertag, losses, COUNT(*) AS n, COUNT(*) FILTER (did_win = 1) AS wins,
         MIN(t) FILTER (did_win = 1) AS a, MAX(t) FILTER (did_win = 1) AS b
  FROM games GROUP BY 1, 2),
best AS (SELECT *, SUM(n) OVER (PARTITION BY player_gamertag) AS games,
                ROW_NUMBER() OVER (PARTITION BY player_gamertag ORDER BY wins DESC, losses) AS rn FROM runs)
SELECT player_gamertag, CAST(games AS BIGINT) AS games, wins AS longest_streak,
       a AS streak_start, b AS streak_end
FROM best WHERE rn = 1
"""

PLAYLIST_TRANSITIONS_SQL = """
WITH current AS (
  SELECT match_id, completion_date, playlist_id FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY match_id ORDER BY ingested_at DESC NULLS LAST, completion_date DESC NULLS LAST,
                                     playlist_id DESC NULLS LAST) AS rn FROM matches) t
  WHERE rn = 1 AND completion_date IS NOT NULL),
games AS (SELECT DISTINCT match_id, player_gamertag FROM match_details WHERE player_gamertag IS NOT NULL),
moves AS (
  SELECT c.playlist_id AS to_playlist, c.completion_date AS t,
         ROW_NUMBER() OVER w AS place,
         LAG(c.playlist_id) OVER w AS from_playlist, LAG(c.completion_date) OVER w AS before
  FROM games g JOIN current c ON c.match_id = g.match_id
  WINDOW w AS (PARTITION BY g.player_gamertag ORDER BY c.completion_date, c.match_id))
SELECT from_playlist, to_playlist, COUNT(*) AS transitions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_playlist) AS share
FROM moves WHERE place > 1 AND t - before <= INTERVAL 30 MINUTE
GROUP BY from_playlist, to_playlist
"""


def win_streaks(games: DataFrame) -> DataFrame:
    """Each player's longest run of wins, from (player, match, ``ended_at``, ``did_win``) rows.

    All wins between two losses share the number of losses before them, a
    running count, so runs are groups and no player's games meet in one task.
    """
    lost = games.withColumns({
        "lost": (F.col("did_win") != 1).cast("int"), "_hour": utc_hour_number("ended_at"),
    })
    order = [F.col("ended_at"), F.col("match_id")]
    numbered = positions_and_prefix_sums(lost, ["player_gamertag"], "_hour", order, "lost", "_pos", "losses")
    won_at = F.when(F.col("lost") == 0, F.col("ended_at"))
    runs = numbered.groupBy("player_gamertag", "losses").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(won_at).alias("wins"),
        F.min(won_at).alias("start"),
        F.max(won_at).alias("end"),
    )
    longest = F.max(F.struct("wins", (-F.col("losses")).alias("earliest"), "start", "end"))
    return runs.groupBy("player_gamertag").agg(F.sum("games").alias("games"), longest.alias("best")).select(
        "player_gamertag",
        "games",
        F.col("best.wins").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
    )


def player_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's longest run of consecutive wins, by current stat lines."""
    details, matches, _ = facts(spark, folder)
    times = matches.groupBy("match_id").agg(F.min("completion_date").alias("ended_at"))
    lines = latest_versions(details).where("did_win IS NOT NULL").select("match_id", "player_gamertag", "did_win")
    return win_streaks(lines.join(times.where("ended_at IS NOT NULL"), "match_id"))


def next_playlists(games: DataFrame, max_gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """How often players go from one playlist to the next, from their distinct games.

    Neighbouring games are found by their position in the player's sequence,
    an equal join that spreads even the busiest player over all tasks.
    """
    placed = positions_and_prefix_sums(
        games.withColumn("_hour", utc_hour_number("completion_date")),
        ["player_gamertag"], "_hour", [F.col("completion_date"), F.col("match_id")], pos_col="place",
    )
    at = F.unix_micros("completion_date")
    before = placed.select(
        "player_gamertag", (F.col("place") + 1).alias("place"),
        F.col("playlist_id").alias("from_playlist"), at.alias("before"),
    )
    moves = (
        placed.select("player_gamertag", "place", F.col("playlist_id").alias("to_playlist"), at.alias("at"))
        .join(before, ["player_gamertag", "place"])
        .where(F.col("at") - F.col("before") <= max_gap_micros)
        .groupBy("from_playlist", "to_playlist")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    total = F.sum("transitions").over(Window.partitionBy("from_playlist"))
    return moves.withColumn("share", F.col("transitions") / total)


def playlist_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which playlist players move to next within a play session."""
    details, matches, _ = facts(spark, folder)
    newest = F.max(F.struct("ingested_at", "completion_date", "playlist_id")).alias("newest")
    current = matches.groupBy("match_id").agg(newest).select(
        "match_id", "newest.completion_date", "newest.playlist_id"
    )
    games = details.where("player_gamertag IS NOT NULL").select("match_id", "player_gamertag").distinct()
    return next_playlists(games.join(current.where("completion_date IS NOT NULL"), "match_id"))
