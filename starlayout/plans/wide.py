"""The wide match relation and the four rankings computed from it.

The wide relation joins player rows to their match (on ``match_id``), then to
the player's medal rows (on ``match_id`` and ``player_gamertag``), then looks
up the medal and the map. It has one row per player, match and medal row, so
a player's kills repeat once per medal: measures over it undo that fan-out
where they must. Players without a medal row drop out, as do matches without
one; the lookups are left joins, so unknown medals and maps stay with NULL
names.

The fact tables are read as they are and joined by shuffled joins, which
adaptive execution can split; only the two jobs that show the co-located joins
read the bucketed store. The lookups are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starlayout.operators.joins import colocated_join, fits_broadcast, lookup
from starlayout.operators.layouts import spread
from starlayout.operators.measures import distinct_count, mean_at_grain, ranked
from starlayout.session import BUCKET_JOIN_SETTINGS, derived_session
from starlayout.sources.bucketed import match_store
from starlayout.sources.match_tables import read_table

PLAYER_MATCH_COLUMNS = [
    "match_id",
    "player_gamertag",
    "player_total_kills",
    "player_total_deaths",
    "mapid",
    "playlist_id",
    "completion_date",
]
PLAYER_MEDAL_COLUMNS = PLAYER_MATCH_COLUMNS + ["medal_id", "count"]
WIDE_COLUMNS = [
    "mapid",
    "medal_id",
    "match_id",
    "player_gamertag",
    "player_total_kills",
    "player_total_deaths",
    "playlist_id",
    "completion_date",
    "count",
    "medal_name",
    "medal_description",
    "map_name",
    "map_description",
]
WIDE_SCHEMA_DDL = (
    "mapid STRING, medal_id BIGINT, match_id STRING, player_gamertag STRING, "
    "player_total_kills INT, player_total_deaths INT, playlist_id STRING, "
    "completion_date TIMESTAMP, count INT, medal_name STRING, medal_description STRING, "
    "map_name STRING, map_description STRING"
)
WIDE_SCHEMA = StructType(
    [
        StructField("mapid", StringType()),
        StructField("medal_id", LongType()),
        StructField("match_id", StringType()),
        StructField("player_gamertag", StringType()),
        StructField("player_total_kills", IntegerType()),
        StructField("player_total_deaths", IntegerType()),
        StructField("playlist_id", StringType()),
        StructField("completion_date", TimestampType()),
        StructField("count", IntegerType()),
        StructField("medal_name", StringType()),
        StructField("medal_description", StringType()),
        StructField("map_name", StringType()),
        StructField("map_description", StringType()),
    ]
)
KILLING_SPREE = "Killing Spree"
#: Column that holds a player's medals where they are kept as a list.
MEDAL_LIST = "medals"

# SQL statement of the wide relation, as a common table expression.
WIDE_CTE = """wide AS (
  SELECT m.mapid, x.medal_id, d.match_id, d.player_gamertag, d.player_total_kills,
         d.player_total_deaths, m.playlist_id, m.completion_date, x.count,
         e.name AS medal_name, e.description AS medal_description,
         p.name AS map_name, p.description AS map_description
  FROM match_details d
  JOIN matches m ON m.match_id = d.match_id
  JOIN medals_matches_players x
    ON x.match_id = d.match_id AND x.player_gamertag = d.player_gamertag
  LEFT JOIN medals e ON e.medal_id = x.medal_id
  LEFT JOIN maps p ON p.mapid = m.mapid)"""

PLAYER_MATCH_JOIN_SQL = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths,
       m.mapid, m.playlist_id, m.completion_date
FROM match_details d JOIN matches m ON m.match_id = d.match_id
"""

PLAYER_MEDAL_JOIN_SQL = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths,
       m.mapid, m.playlist_id, m.completion_date, x.medal_id, x.count
FROM match_details d JOIN matches m ON m.match_id = d.match_id
JOIN medals_matches_players x
  ON x.match_id = d.match_id AND x.player_gamertag = d.player_gamertag
"""

MEDAL_LOOKUP_JOIN_SQL = """
SELECT x.match_id, x.player_gamertag, x.medal_id, x.count,
       e.name AS medal_name, e.description AS medal_description
FROM medals_matches_players x LEFT JOIN medals e ON e.medal_id = x.medal_id
"""

MATCH_MEDAL_WIDE_SQL = f"WITH {WIDE_CTE} SELECT * FROM wide"

AVG_KILLS_PER_PLAYER_SQL = f"""WITH {WIDE_CTE}
SELECT player_gamertag, AVG(player_total_kills) AS avg_kills
FROM (SELECT DISTINCT match_id, player_gamertag, player_total_kills FROM wide) g
GROUP BY player_gamertag
ORDER BY avg_kills DESC NULLS LAST, player_gamertag NULLS LAST"""

MOST_PLAYED_PLAYLIST_SQL = f"""WITH {WIDE_CTE}
SELECT playlist_id, COUNT(DISTINCT match_id) AS num_matches
FROM wide GROUP BY playlist_id ORDER BY num_matches DESC, playlist_id NULLS LAST"""

MOST_PLAYED_MAP_SQL = f"""WITH {WIDE_CTE}
SELECT mapid, map_name, COUNT(DISTINCT match_id) AS num_matches
FROM wide GROUP BY mapid, map_name
ORDER BY num_matches DESC, mapid NULLS LAST, map_name NULLS LAST"""

KILLING_SPREES_BY_MAP_SQL = f"""WITH {WIDE_CTE}
SELECT mapid, map_name, CAST(SUM(count) AS BIGINT) AS total_killing_sprees
FROM wide WHERE medal_name = 'Killing Spree'
GROUP BY mapid, map_name
ORDER BY total_killing_sprees DESC NULLS LAST, mapid NULLS LAST, map_name NULLS LAST"""


# ---------------------------------------------------------------- relations


def join_player_match(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Player rows inner-joined to their match on ``match_id`` (bag semantics)."""
    joined = colocated_join(
        details.select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths"),
        matches.select("match_id", "mapid", "playlist_id", "completion_date"),
        "match_id",
    )
    return joined.select(*PLAYER_MATCH_COLUMNS)


def join_player_medals(player_match: DataFrame, medal_rows: DataFrame) -> DataFrame:
    """Attach medal rows to player-in-match rows on (match_id, player_gamertag)."""
    joined = colocated_join(
        player_match,
        medal_rows.select("match_id", "player_gamertag", "medal_id", "count"),
        ["match_id", "player_gamertag"],
    )
    return joined.select(*PLAYER_MEDAL_COLUMNS)


def join_medal_lists(player_match: DataFrame, medal_rows: DataFrame) -> DataFrame:
    """``join_player_medals`` with one row per player row, whose medals are a list.

    A player's values aren't repeated per medal, so such rows take far less room
    to move, sort and keep. ``layouts.spread`` of the list gives the same rows.
    A list holds what one player earned in one match.
    """
    lists = (
        medal_rows.where(F.col("player_gamertag").isNotNull())
        .groupBy("match_id", "player_gamertag")
        .agg(F.collect_list(F.struct("medal_id", "count")).alias(MEDAL_LIST))
    )
    return colocated_join(player_match, lists, ["match_id", "player_gamertag"])


def enrich_medals(medal_rows: DataFrame, medals: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Left lookup of medal name and description (and ``extra`` attributes)."""
    columns = {"name": "medal_name", "description": "medal_description", **(extra or {})}
    return lookup(medal_rows, medals, "medal_id", columns)


def enrich_maps(rows: DataFrame, maps: DataFrame) -> DataFrame:
    """Left lookup of map name and description."""
    return lookup(rows, maps, "mapid", {"name": "map_name", "description": "map_description"})


def build_wide(
    details: DataFrame,
    matches: DataFrame,
    medal_rows: DataFrame,
    medals: DataFrame,
    maps: DataFrame,
    extra_medal_columns: dict[str, str] | None = None,
) -> DataFrame:
    """The wide relation from the three facts and the two lookups."""
    player_medals = join_player_medals(join_player_match(details, matches), medal_rows)
    enriched = enrich_maps(enrich_medals(player_medals, medals, extra_medal_columns), maps)
    return enriched.select(*WIDE_COLUMNS, *(extra_medal_columns or {}).values())


def bucket_join_session(spark: SparkSession) -> SparkSession:
    """A session whose plans join the bucketed facts without a shuffle."""
    return derived_session(spark, BUCKET_JOIN_SETTINGS)


def facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw facts as they are now (details, matches, medal rows)."""
    details, matches, medal_rows = (
        read_table(spark, folder, name) for name in ("match_details", "matches", "medals_matches_players")
    )
    return details, matches, medal_rows


def bucketed_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three facts from the bucketed store, which join without a shuffle."""
    store = match_store(spark, folder)
    session = bucket_join_session(spark)
    details, matches, medal_rows = (
        store.scan(name, session) for name in ("match_details", "matches", "medals_matches_players")
    )
    return details, matches, medal_rows


def wide_relation(
    spark: SparkSession, folder: str, extra_medal_columns: dict[str, str] | None = None
) -> DataFrame:
    """The wide relation of the data set under ``folder``, from its raw tables."""
    details, matches, medal_rows = facts(spark, folder)
    return build_wide(
        details,
        matches,
        medal_rows,
        read_table(spark, folder, "medals"),
        read_table(spark, folder, "maps"),
        extra_medal_columns,
    )


def unnamed_wide(
    player_medals: DataFrame, medals: DataFrame, maps: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The wide relation without the lookups' long texts, and what adds them.

    The second step moves no rows. Lookups too large for that are joined in the first.
    Medals may be lists (``join_medal_lists``), which the second step spreads if they still are.
    """
    sides = [medals.select("medal_id", "name", "description"), maps.select("mapid", "name", "description")]

    def named(rows: DataFrame) -> DataFrame:
        if MEDAL_LIST in rows.columns:
            rows = spread(rows, MEDAL_LIST)
        return enrich_maps(enrich_medals(rows, medals), maps).select(*WIDE_COLUMNS)

    if all(fits_broadcast(side) for side in sides):
        return player_medals, named
    return named(player_medals), lambda rows: rows


# ----------------------------------------------------------------- rankings


def rank_avg_kills(wide: DataFrame) -> DataFrame:
    """Players by mean kills per game, each distinct (match, player, kills) once."""
    means = mean_at_grain(
        wide,
        ["match_id", "player_gamertag", "player_total_kills"],
        ["player_gamertag"],
        "player_total_kills",
        "avg_kills",
    )
    return ranked(means, "avg_kills", ["player_gamertag"])


def rank_playlists(wide: DataFrame) -> DataFrame:
    """Playlists by distinct matches."""
    counts = distinct_count(wide, ["playlist_id"], "match_id", "num_matches")
    return ranked(counts, "num_matches", ["playlist_id"])


def rank_maps(wide: DataFrame) -> DataFrame:
    """Maps, by id and display name, by distinct matches."""
    counts = distinct_count(wide, ["mapid", "map_name"], "match_id", "num_matches")
    return ranked(counts, "num_matches", ["mapid", "map_name"])


def rank_killing_spree_maps(wide: DataFrame) -> DataFrame:
    """Maps by the summed count of medals named exactly 'Killing Spree'."""
    totals = (
        wide.where(F.col("medal_name") == KILLING_SPREE)
        .groupBy("mapid", "map_name")
        .agg(F.sum("count").cast("bigint").alias("total_killing_sprees"))
    )
    return ranked(totals, "total_killing_sprees", ["mapid", "map_name"])


def killing_spree_rows(
    medal_rows: DataFrame, details: DataFrame, matches: DataFrame, medals: DataFrame
) -> DataFrame:
    """The Killing Spree rows of the wide relation: match, player, count and map id.

    Medal rows are first narrowed to the Killing Spree medal ids (a small
    broadcast lookup), so only those rows meet the player and match tables. A
    repeated player or match row multiplies the medal rows it meets, exactly
    as in the wide relation.
    """
    sprees = medals.where(F.col("name") == KILLING_SPREE).select("medal_id")
    if fits_broadcast(sprees):
        sprees = F.broadcast(sprees)
    rows = medal_rows.join(sprees, "medal_id", "left_semi").select("match_id", "player_gamertag", "count")
    rows = rows.join(details.select("match_id", "player_gamertag"), ["match_id", "player_gamertag"])
    return rows.join(matches.select("match_id", "mapid"), "match_id")


def killing_sprees_per_map(
    medal_rows: DataFrame, details: DataFrame, matches: DataFrame, medals: DataFrame, maps: DataFrame
) -> DataFrame:
    """Killing Spree totals per map, from static or streamed medal rows."""
    rows = lookup(killing_spree_rows(medal_rows, details, matches, medals), maps, "mapid", {"name": "map_name"})
    return rows.groupBy("mapid", "map_name").agg(F.sum("count").cast("bigint").alias("total_killing_sprees"))


# --------------------------------------------------------------------- jobs


def player_match_join(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows joined to their matches, co-located on the bucket key."""
    store = match_store(spark, folder, names=("match_details", "matches"))
    session = bucket_join_session(spark)
    return join_player_match(store.scan("match_details", session), store.scan("matches", session))


def player_medal_join(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows attached to player-in-match rows on the composite key."""
    details, matches, medal_rows = bucketed_facts(spark, folder)
    return join_player_medals(join_player_match(details, matches), medal_rows)


def medal_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows with the medal's name and description; unknown medals kept."""
    enriched = enrich_medals(
        read_table(spark, folder, "medals_matches_players"), read_table(spark, folder, "medals")
    )
    return enriched.select(
        "match_id", "player_gamertag", "medal_id", "count", "medal_name", "medal_description"
    )


def match_medal_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide relation: one row per player, match and medal row."""
    return wide_relation(spark, folder)


def avg_kills_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Players ranked by average kills per game (games with a medal only)."""
    return rank_avg_kills(wide_relation(spark, folder))


def most_played_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Playlists ranked by distinct matches in the wide relation."""
    return rank_playlists(wide_relation(spark, folder))


def most_played_map(spark: SparkSession, folder: str) -> DataFrame:
    """Maps ranked by distinct matches in the wide relation."""
    return rank_maps(wide_relation(spark, folder))


def killing_sprees_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Maps ranked by Killing Spree medals earned on them."""
    details, matches, medal_rows = facts(spark, folder)
    medals, maps = read_table(spark, folder, "medals"), read_table(spark, folder, "maps")
    totals = killing_sprees_per_map(medal_rows, details, matches, medals, maps)
    return ranked(totals, "total_killing_sprees", ["mapid", "map_name"])
