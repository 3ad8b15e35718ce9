"""Approximate answers with stated error bounds, and random audit samples.

Distinct players use HyperLogLog++ and kill percentiles use Greenwald-Khanna
summaries, both merged map-side so no group is ever collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.sources.match_tables import read_table
from starlayout.plans.wide import facts, join_player_match

#: Relative standard deviation of the distinct-count sketch (about 16k registers).
DISTINCT_RSD = 0.01
#: Accuracy of the percentile summaries: rank error at most 1/ACCURACY of the group.
PERCENTILE_ACCURACY = 10_000
#: Share of all player rows above which a player counts as frequent.
FREQUENT_SHARE = 0.001
#: Sampling rate and resolution of the hash-based match sample.
SAMPLE_RATE = 0.01
SAMPLE_RESOLUTION = 1_000_000


def _joined_players(spark: SparkSession, folder: str) -> DataFrame:
    details, matches, _ = facts(spark, folder)
    return join_player_match(details, matches)


def approx_distinct_players_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Exact joined rows and estimated distinct players per map."""
    rows = _joined_players(spark, folder).where(
        F.col("mapid").isNotNull() & F.col("player_gamertag").isNotNull()
    )
    return rows.groupBy("mapid").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("player_gamertag", DISTINCT_RSD).alias("approx_players"),
    )


def approx_kills_quantiles_by_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and approximate 50th, 90th and 99th kill percentiles per playlist."""
    rows = _joined_players(spark, folder).where(F.col("player_total_kills").isNotNull())
    summary = rows.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(
            "player_total_kills", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
        ).alias("q"),
    )
    return summary.select(
        "playlist_id",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def frequent_players_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Players holding more than 0.1% of all player rows, with their row counts.

    Counts are exact (a map-side combined count per player), which is within
    any error the question allows; the total row count is one scalar.
    """
    rows = read_table(spark, folder, "match_details").where(F.col("player_gamertag").isNotNull())
    total = rows.count()
    counts = rows.groupBy("player_gamertag").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") > F.lit(FREQUENT_SHARE * total))


def sample_matches(matches: DataFrame, rate: float = SAMPLE_RATE, seed: int = 42) -> DataFrame:
    """Keep each distinct match independently with probability ``rate``.

    The decision is a hash of (match_id, seed), so it is the same for every
    copy of a match and is taken before any shuffle; only kept rows are
    de-duplicated. Every playlist (NULL included) is sampled at the same rate.
    """
    threshold = int(rate * SAMPLE_RESOLUTION)
    draw = F.pmod(F.xxhash64(F.col("match_id"), F.lit(seed)), F.lit(SAMPLE_RESOLUTION))
    kept = matches.where(draw < F.lit(threshold))
    return kept.groupBy("match_id").agg(F.min("playlist_id").alias("playlist_id"))


def stratified_match_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% random sample of matches within every playlist, for manual audit."""
    return sample_matches(read_table(spark, folder, "matches").select("match_id", "playlist_id"))
