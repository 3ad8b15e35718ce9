"""The five raw match tables and the declared schemas of the stored facts.

Raw tables are read lazily from Parquet, one table per ``<name>.parquet``
under a folder, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starlayout.session import derived_session

#: Names of the raw tables: three fact tables that grow, two fixed lookups.
FACT_TABLES = ("matches", "match_details", "medals_matches_players")
LOOKUP_TABLES = ("medals", "maps")

#: Declared columns and types of the stored (bucketed) fact tables.
STORED_FACT_SCHEMAS = {
    "matches": "match_id STRING, mapid STRING, playlist_id STRING, completion_date TIMESTAMP",
    "match_details": (
        "match_id STRING, player_gamertag STRING, player_total_kills INT, player_total_deaths INT"
    ),
    "medals_matches_players": (
        "match_id STRING, player_gamertag STRING, medal_id BIGINT, count INT"
    ),
}

#: Full raw schemas of the fact tables as delivered by the feed.
RAW_FACT_SCHEMAS = {
    "matches": (
        "match_id STRING, mapid STRING, playlist_id STRING, completion_date TIMESTAMP, "
        "is_team_game BOOLEAN, is_match_over BOOLEAN, game_mode STRING, "
        "match_duration STRING, ingested_at TIMESTAMP"
    ),
    "match_details": (
        "match_id STRING, player_gamertag STRING, player_total_kills INT, "
        "player_total_deaths INT, player_total_assists INT, team_id INT, did_win INT, "
        "ingested_at TIMESTAMP"
    ),
    "medals_matches_players": STORED_FACT_SCHEMAS["medals_matches_players"],
}

#: Bucket key of every stored fact table.
BUCKET_KEY = "match_id"

#: Source bytes for each partition that a shuffle starts with. A task sorts and groups a
#: partition in memory, where rows take many times the room of the source files.
PARTITION_BYTES = 4 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _source_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getContentSummary(place).getLength()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet``.

    Shuffles of a large table start with more partitions than the session asks
    for, so that tasks don't grow with the table. Adaptive execution merges
    those that turn out small. A number that the caller set for that stays.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    partitions = -(-_source_bytes(spark, path) // PARTITION_BYTES)
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")) and not spark.conf.get(FIRST_PARTITIONS, None):
        spark = derived_session(spark, {FIRST_PARTITIONS: str(partitions)})
    return spark.read.parquet(path)


@dataclass(frozen=True)
class MatchTables:
    """The five raw tables of one data set, as lazy DataFrames."""

    matches: DataFrame
    match_details: DataFrame
    medals_matches_players: DataFrame
    medals: DataFrame
    maps: DataFrame

    def facts(self) -> dict[str, DataFrame]:
        return {
            "matches": self.matches,
            "match_details": self.match_details,
            "medals_matches_players": self.medals_matches_players,
        }


def read_match_tables(spark: SparkSession, folder: str) -> MatchTables:
    """Read the five raw match tables found under ``folder``."""
    return MatchTables(
        **{name: read_table(spark, folder, name) for name in FACT_TABLES + LOOKUP_TABLES}
    )
