"""Player ratings from team wins and losses, applied in completion order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayout.functions.calendar import utc_day_number
from starlayout.operators.ratings import INITIAL_RATING, periodic_team_elo
from starlayout.plans.players import latest_versions
from starlayout.session import new_run_folder
from starlayout.sources.match_tables import read_table

#: Length of a rating period in days: matches completed in the same period
#: are rated from the ratings at its start.
PERIOD_DAYS = 7
#: The same for ratings that predict single matches: longer periods predict as well and need fewer steps.
PREDICTION_PERIOD_DAYS = 28


def rated_rows(
    details: DataFrame,
    matches: DataFrame,
    period_days: int = PERIOD_DAYS,
    with_mode: bool = False,
) -> DataFrame:
    """One row per player and completed match with a known team and result.

    A player's current stat line per match is used (re-deliveries and
    corrections do not count twice); a match delivered several times takes
    its earliest completion time. With ``with_mode`` the rows also carry the
    match's game mode, lower-cased and trimmed, as first delivered among the
    deliveries that name one; matches without a mode are left out.
    """
    lines = latest_versions(details).where(
        F.col("team_id").isNotNull() & F.col("did_win").isin(0, 1)
    )
    completed = matches.where(F.col("completion_date").isNotNull())
    measures = [F.min("completion_date").alias("completion_date")]
    if with_mode:
        mode = F.lower(F.trim("game_mode"))
        # min skips the NULL structs of deliveries without a mode.
        first_mode = F.min(F.when(mode != "", F.struct("ingested_at", mode.alias("mode"))))
        measures.append(first_mode.getField("mode").alias("mode"))
    completed = completed.groupBy("match_id").agg(*measures)
    if with_mode:
        completed = completed.where(F.col("mode").isNotNull())
    return lines.join(completed, "match_id").select(
        F.floor(utc_day_number("completion_date") / F.lit(period_days)).cast("int").alias("period"),
        "match_id",
        "team_id",
        F.col("player_gamertag").alias("player"),
        F.col("did_win").cast("double").alias("won"),
        *(["mode"] if with_mode else []),
    )


def player_rating_elo(spark: SparkSession, folder: str) -> DataFrame:
    """Team Elo rating per player, updated week by week in completion order."""
    rows = rated_rows(read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"))
    ratings = periodic_team_elo(spark, rows, new_run_folder(spark, "elo"))
    return ratings.select(F.col("player").alias("player_gamertag"), "rating", "games")


def player_rating_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Team Elo per player and game mode, each mode rated on its own.

    Skill in one mode says little about another, so a player holds one
    rating per mode (lower-cased, trimmed), built week by week from that
    mode's matches only.
    """
    rows = rated_rows(
        read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"), with_mode=True
    )
    ratings = periodic_team_elo(spark, rows, new_run_folder(spark, "elo-mode"), scope=["mode"])
    return ratings.select(
        F.col("mode").alias("game_mode"), F.col("player").alias("player_gamertag"), "rating", "games"
    )


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's rating and games played so far after every period they played in.

    Periods are the 7-day spans counted from 1970-01-01 UTC; ``period_start``
    is the first day of one.
    """
    work = new_run_folder(spark, "elo-history")
    rows = rated_rows(read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"))
    periodic_team_elo(spark, rows, work, history=f"{work}/history")
    stored = spark.read.schema("player string, rating double, games bigint, period int").parquet(
        f"{work}/history"
    )
    return stored.select(
        F.col("player").alias("player_gamertag"),
        F.date_from_unix_date(F.col("period") * F.lit(PERIOD_DAYS)).alias("period_start"),
        "rating",
        "games",
    )


def decided_lines(details: DataFrame, matches: DataFrame) -> DataFrame:
    """The current stat lines of matches between two teams, exactly one of which won.

    Returns (match_id, player, team_id, match_time, period, won), where ``won``
    is the team's result and the time is the match's earliest known one.
    """
    lines = latest_versions(details).where("team_id IS NOT NULL")
    teams = lines.groupBy("match_id", "team_id").agg(F.max(F.coalesce(F.col("did_win") == 1, F.lit(False))).alias("won"))
    decided = (
        teams.groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("teams"), F.count_if("won").alias("winners"), F.max_by("team_id", "won").alias("winner"))
        .where("teams = 2 AND winners = 1")
    )
    times = matches.groupBy("match_id").agg(F.min("completion_date").alias("match_time")).where("match_time IS NOT NULL")
    return lines.join(decided.join(times, "match_id"), "match_id").select(
        "match_id",
        F.col("player_gamertag").alias("player"),
        "team_id",
        "match_time",
        F.floor(utc_day_number("match_time") / F.lit(PREDICTION_PERIOD_DAYS)).cast("int").alias("period"),
        (F.col("team_id") == F.col("winner")).cast("double").alias("won"),
    )


def ratings_before(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Add to ``decided_lines`` each player's earlier games and the rating held before the match.

    The rating is the one after the last period before the match's own in which
    the player had a game, so neither the match nor a later one has a part in
    it. Games are counted per day and carried over from day to day, and ratings
    are looked up once per player and day: a player with very many games keeps
    many tasks busy, not one.
    """
    periodic_team_elo(spark, lines, work, history=f"{work}/history")
    after = spark.read.schema("player string, rating double, games bigint, period int").parquet(f"{work}/history")
    in_time = Window.partitionBy("player").orderBy("period")
    held = after.select("player", "period", F.lag("rating").over(in_time).alias("held"))
    dated = lines.withColumn("day", utc_day_number("match_time"))
    days = dated.groupBy("player", "period", "day").agg(F.count(F.lit(1)).alias("games"))
    earlier_days = Window.partitionBy("player").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("games_earlier", F.coalesce(F.sum("games").over(earlier_days), F.lit(0)))
    days = days.join(held, ["player", "period"], "left").select("player", "day", "games_earlier", "held")
    same_day = (
        Window.partitionBy("player", "day")
        .orderBy(F.unix_micros("match_time"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        dated.withColumn("games_today", F.count(F.lit(1)).over(same_day))
        .join(days, ["player", "day"])
        .select(
            "match_id", "player", "team_id", "match_time",
            (F.col("games_earlier") + F.col("games_today")).alias("games_before"),
            F.coalesce("held", F.lit(INITIAL_RATING)).alias("rating_before"),
        )
    )


def rating_before_match(spark: SparkSession, folder: str) -> DataFrame:
    """The rating that each player held just before each match, to judge how even matches were.

    Covers matches with a known time between two teams of which exactly one won.
    """
    work = new_run_folder(spark, "elo-before")
    lines = decided_lines(read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"))
    lines.write.parquet(f"{work}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{work}/lines")
    return ratings_before(spark, lines, work).withColumnRenamed("player", "player_gamertag")
