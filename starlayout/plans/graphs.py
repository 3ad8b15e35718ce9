"""Player communities and a win-based player ranking over shared matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.operators.graph import connected_components, loser_winner_pagerank
from starlayout.operators.pairs import shared_group_counts
from starlayout.sources.match_tables import read_table


#: Shared matches from which two players count as playing together.
MIN_SHARED_MATCHES = 5

PLAYER_PAIR_COOCCURRENCE_SQL = """
WITH links AS (SELECT DISTINCT match_id, player_gamertag FROM match_details
               WHERE player_gamertag IS NOT NULL)
SELECT a.player_gamertag AS player_a, b.player_gamertag AS player_b,
       COUNT(*) AS shared_matches
FROM links a JOIN links b ON a.match_id = b.match_id AND a.player_gamertag < b.player_gamertag
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""


def player_pairs(details: DataFrame, min_shared: int = MIN_SHARED_MATCHES) -> DataFrame:
    """Pairs of players who shared at least ``min_shared`` distinct matches."""
    return shared_group_counts(details, "player_gamertag", "match_id", min_shared).select(
        F.col("member_a").alias("player_a"),
        F.col("member_b").alias("player_b"),
        F.col("shared").alias("shared_matches"),
    )


def player_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Players who often play in the same match, such as parties of friends."""
    return player_pairs(read_table(spark, folder, "match_details"))


def player_groups(details: DataFrame) -> DataFrame:
    """Connected groups of players linked through shared matches."""
    labels = connected_components(
        details.select("player_gamertag", "match_id"), "player_gamertag", "match_id"
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        "player_gamertag", F.col("component").alias("group_id"), "group_size"
    )


def connected_player_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Players grouped into communities connected through shared matches."""
    return player_groups(read_table(spark, folder, "match_details"))


def win_rank(details: DataFrame) -> DataFrame:
    """PageRank score per player over the who-lost-to-whom graph."""
    outcomes = details.where(
        F.col("player_gamertag").isNotNull() & F.col("did_win").isin(0, 1)
    ).select(
        "player_gamertag",
        "match_id",
        (F.col("did_win") == 0).alias("lost"),
        (F.col("did_win") == 1).alias("won"),
    )
    return loser_winner_pagerank(outcomes, "player_gamertag", "match_id")


def player_win_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Players ranked by PageRank over the graph of who lost to whom."""
    return win_rank(read_table(spark, folder, "match_details"))
