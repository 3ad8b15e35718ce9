"""Every version of a player's stat line, so that past reports can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayout.plans.players import LATEST_ORDER
from starlayout.sources.match_tables import read_table

KEYS = ["match_id", "player_gamertag"]
VALUES = ["player_total_kills", "player_total_deaths", "player_total_assists", "team_id", "did_win"]


def stat_line_versions(details: DataFrame) -> DataFrame:
    """One row per stretch of deliveries in which a stat line kept its values.

    Of several rows delivered at once, the one that would be current counts, so
    repeated rows change nothing. ``valid_to`` is null for the current version.
    Rows without a gamertag are left out.
    """
    line = F.struct(*[name for name in LATEST_ORDER if name != "ingested_at"])
    deliveries = (
        details.where("player_gamertag IS NOT NULL")
        .groupBy(*KEYS, "ingested_at")
        .agg(F.max(line).alias("line"))
    )
    in_time = Window.partitionBy(*KEYS).orderBy("ingested_at")
    # No line comes before the first; it differs from every line, even one of nulls only.
    changed = ~F.col("line").eqNullSafe(F.lag("line").over(in_time))
    return (
        deliveries.withColumn("changed", changed)
        .where("changed")
        .select(
            *KEYS,
            F.row_number().over(in_time).alias("version"),
            *[F.col(f"line.{name}") for name in VALUES],
            F.col("ingested_at").alias("valid_from"),
            F.lead("ingested_at").over(in_time).alias("valid_to"),
        )
    )


def stat_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of every player's stat line per match, with the time each was current."""
    return stat_line_versions(read_table(spark, folder, "match_details"))


STAT_LINE_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
      PARTITION BY match_id, player_gamertag, ingested_at
      ORDER BY player_total_kills DESC NULLS LAST, player_total_deaths DESC NULLS LAST,
        player_total_assists DESC NULLS LAST, did_win DESC NULLS LAST, team_id DESC NULLS LAST) AS nth
    FROM match_details WHERE player_gamertag IS NOT NULL)
  WHERE nth = 1),
c AS (
  SELECT *, ROW_NUMBER() OVER w = 1
      OR player_total_kills IS DISTINCT FROM LAG(player_total_kills) OVER w
      OR player_total_deaths IS DISTINCT FROM LAG(player_total_deaths) OVER w
      OR player_total_assists IS DISTINCT FROM LAG(player_total_assists) OVER w
      OR team_id IS DISTINCT FROM LAG(team_id) OVER w
      OR did_win IS DISTINCT FROM LAG(did_win) OVER w AS changed
  FROM d WINDOW w AS (PARTITION BY match_id, player_gamertag ORDER BY ingested_at))
SELECT match_id, player_gamertag, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version,
  player_total_kills, player_total_deaths, player_total_assists, team_id, did_win,
  ingested_at AS valid_from, LEAD(ingested_at) OVER w AS valid_to
FROM c WHERE changed WINDOW w AS (PARTITION BY match_id, player_gamertag ORDER BY ingested_at)
"""
