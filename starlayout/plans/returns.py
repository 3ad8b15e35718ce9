"""Forecast of the players who will play again soon, learnt from earlier games only."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.functions.text import gamertag_normal_form
from starlayout.sources.match_tables import read_table

CUTOFF = dt.datetime(2016, 11, 1, tzinfo=dt.timezone.utc)
#: How soon a player must be back, and how far back games are counted, in days.
HORIZON_DAYS = 28
RECENT_DAYS = (7, 28, 84)
FEATURES = ["since_last", "since_first", "games", *[f"games_{days}" for days in RECENT_DAYS]]


def player_game_times(details: DataFrame, matches: DataFrame) -> DataFrame:
    """One row (``player``, ``played_at``) per player and match with a known end, spellings united."""
    times = matches.groupBy("match_id").agg(F.min("completion_date").alias("played_at")).where("played_at IS NOT NULL")
    players = details.where("player_gamertag IS NOT NULL").select(
        "match_id", gamertag_normal_form("player_gamertag").alias("player")
    )
    return players.distinct().join(times, "match_id").select("player", "played_at")


def as_of(games: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """What a player's games before ``cutoff`` show, and whether they ``returned`` soon after it.

    Players without an earlier game have no row. Only ``returned`` looks past the cutoff.
    """
    end = cutoff + dt.timedelta(days=HORIZON_DAYS)
    past = F.col("played_at") < F.lit(cutoff)

    def days_to(time: Column) -> Column:
        return F.log1p((F.unix_micros(F.lit(cutoff)) - F.unix_micros(time)) / 86_400e6)

    def games_since(days: int | None) -> Column:
        recent = past if days is None else past & (F.col("played_at") >= F.lit(cutoff - dt.timedelta(days=days)))
        return F.log1p(F.count_if(recent).cast("double"))

    before = F.when(past, F.col("played_at"))
    return (
        games.groupBy("player")
        .agg(
            days_to(F.max(before)).alias("since_last"),
            days_to(F.min(before)).alias("since_first"),
            games_since(None).alias("games"),
            *[games_since(days).alias(f"games_{days}") for days in RECENT_DAYS],
            (F.count_if(~past & (F.col("played_at") < F.lit(end))) > 0).alias("returned"),
        )
        .where("since_last IS NOT NULL")
    )


def return_forecast(games: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """(``player``, ``returned``, ``return_probability``) for every player with a game before ``cutoff``.

    The model learns from who returned after a cutoff one horizon earlier, so
    nothing from ``cutoff`` on reaches it. Without players at that time, every
    probability is one half.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = as_of(games.where(F.col("played_at") < F.lit(cutoff)), cutoff - dt.timedelta(days=HORIZON_DAYS))
    training = assembler.transform(known.withColumn("label", F.col("returned").cast("double")))
    current = as_of(games, cutoff)
    if training.isEmpty():
        return current.select("player", "returned", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(training)
    return model.transform(assembler.transform(current)).select(
        "player", "returned", vector_to_array("probability")[1].alias("return_probability")
    )


def player_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's chance of playing again within four weeks of the start of November 2016."""
    games = player_game_times(read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"))
    # The games feed the fit and the forecast; storing them once saves a join and the names' folding.
    return return_forecast(games.checkpoint())
