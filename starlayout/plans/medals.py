"""Medal earnings: leaderboards, per-player profiles and per-map mixes.

One medal holds about a tenth of all medal rows, so every per-medal measure
is first reduced per (medal, player) and only then per medal; top lists per
medal are cut in two salted passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.operators.joins import lookup
from starlayout.operators.measures import top_n_per_group
from starlayout.operators.pairs import shared_group_counts
from starlayout.session import new_run_folder
from starlayout.sources.match_tables import read_table
from starlayout.plans.wide import WIDE_CTE, facts, killing_spree_rows, wide_relation

#: Medal classifications pivoted into columns, as (column, exact class value).
MEDAL_CLASSES = [
    ("spree", "Spree"),
    ("multikill", "MultiKill"),
    ("style", "Style"),
    ("objective", "Objective"),
    ("vehicle", "Vehicle"),
    ("assist", "Assist"),
    ("breakout", "Breakout"),
]

MEDAL_LEADERBOARD_SQL = """
SELECT x.medal_id, e.name AS medal_name, x.total_count, x.medal_rows, x.earners
FROM (SELECT medal_id, CAST(SUM(count) AS BIGINT) AS total_count, COUNT(*) AS medal_rows,
             COUNT(DISTINCT player_gamertag) AS earners
      FROM medals_matches_players GROUP BY medal_id) x
LEFT JOIN medals e ON e.medal_id = x.medal_id
"""

TOP_MEDAL_EARNERS_SQL = """
SELECT medal_id, CAST(rank AS INTEGER) AS rank, player_gamertag, total_count FROM (
  SELECT medal_id, player_gamertag, total_count,
         ROW_NUMBER() OVER (PARTITION BY medal_id ORDER BY total_count DESC, player_gamertag) AS rank
  FROM (SELECT medal_id, player_gamertag, CAST(SUM(count) AS BIGINT) AS total_count
        FROM medals_matches_players
        WHERE player_gamertag IS NOT NULL AND count IS NOT NULL
        GROUP BY medal_id, player_gamertag) s) r
WHERE rank <= 10
"""

KILLING_SPREES_BY_PLAYER_SQL = f"""WITH {WIDE_CTE}
SELECT player_gamertag, CAST(SUM(count) AS BIGINT) AS total_killing_sprees,
       COUNT(DISTINCT match_id) AS matches
FROM wide WHERE medal_name = 'Killing Spree' GROUP BY player_gamertag
"""

PLAYER_MEDAL_PROFILE_SQL = """
WITH x AS (SELECT * FROM medals_matches_players WHERE player_gamertag IS NOT NULL),
per_medal AS (SELECT player_gamertag, medal_id, SUM(count) AS s FROM x
              GROUP BY player_gamertag, medal_id),
fav AS (SELECT player_gamertag, medal_id,
               ROW_NUMBER() OVER (PARTITION BY player_gamertag ORDER BY s DESC, medal_id) AS rn
        FROM per_medal WHERE s IS NOT NULL)
SELECT p.player_gamertag, p.medal_rows, p.total_medals, p.distinct_medals,
       f.medal_id AS favorite_medal_id, e.name AS favorite_medal_name
FROM (SELECT player_gamertag, COUNT(*) AS medal_rows, CAST(SUM(count) AS BIGINT) AS total_medals,
             COUNT(DISTINCT medal_id) AS distinct_medals
      FROM x GROUP BY player_gamertag) p
LEFT JOIN fav f ON f.player_gamertag = p.player_gamertag AND f.rn = 1
LEFT JOIN medals e ON e.medal_id = f.medal_id
"""

MEDAL_MIX_BY_MAP_SQL = (
    f"WITH {WIDE_CTE}, w AS (SELECT wide.mapid, wide.count, e.classification AS class "
    "FROM wide LEFT JOIN medals e ON e.medal_id = wide.medal_id)\nSELECT mapid, "
    + ", ".join(
        f"CAST(COALESCE(SUM(CASE WHEN class = '{value}' THEN count END), 0) AS BIGINT) AS {name}"
        for name, value in MEDAL_CLASSES
    )
    + ", CAST(COALESCE(SUM(CASE WHEN class IS NULL OR class NOT IN ("
    + ", ".join(f"'{value}'" for _, value in MEDAL_CLASSES)
    + ") THEN count END), 0) AS BIGINT) AS other\nFROM w GROUP BY mapid"
)

MEDALS_PER_GAME_BY_PLAYLIST_SQL = """
WITH games AS (SELECT DISTINCT match_id, player_gamertag FROM match_details
               WHERE player_gamertag IS NOT NULL),
earned AS (SELECT match_id, player_gamertag, SUM(count) AS medals FROM medals_matches_players
           GROUP BY match_id, player_gamertag),
playlists AS (SELECT DISTINCT match_id, playlist_id FROM matches)
SELECT p.playlist_id, COUNT(*) AS player_games, AVG(COALESCE(e.medals, 0)) AS medals_per_game
FROM games g JOIN playlists p ON p.match_id = g.match_id
LEFT JOIN earned e ON e.match_id = g.match_id AND e.player_gamertag = g.player_gamertag
GROUP BY p.playlist_id
"""

PLAYLIST_MAP_MATRIX_SQL = f"""WITH {WIDE_CTE}
SELECT playlist_id, mapid, COUNT(DISTINCT match_id) AS num_matches, COUNT(*) AS medal_rows
FROM wide GROUP BY playlist_id, mapid
"""

PLAYLIST_MAP_ROLLUP_SQL = f"""WITH {WIDE_CTE}
SELECT 'playlist_map' AS level, playlist_id, mapid, COUNT(DISTINCT match_id) AS num_matches
FROM wide GROUP BY playlist_id, mapid
UNION ALL
SELECT 'playlist', playlist_id, NULL, COUNT(DISTINCT match_id) FROM wide GROUP BY playlist_id
UNION ALL
SELECT 'all', NULL, NULL, COUNT(DISTINCT match_id) FROM wide
"""


def medal_totals(medal_rows: DataFrame, medals: DataFrame) -> DataFrame:
    """Total count, rows and distinct earners per medal, with its name."""
    per_player = medal_rows.groupBy("medal_id", "player_gamertag").agg(
        F.sum("count").alias("s"), F.count(F.lit(1)).alias("n")
    )
    per_medal = per_player.groupBy("medal_id").agg(
        F.sum("s").cast("bigint").alias("total_count"),
        F.sum("n").cast("bigint").alias("medal_rows"),
        F.count("player_gamertag").alias("earners"),
    )
    named = lookup(per_medal, medals, "medal_id", {"name": "medal_name"})
    return named.select("medal_id", "medal_name", "total_count", "medal_rows", "earners")


def medal_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Total earnings, rows and distinct earners per earned medal."""
    return medal_totals(
        read_table(spark, folder, "medals_matches_players"), read_table(spark, folder, "medals")
    )


def top_medal_earners(spark: SparkSession, folder: str) -> DataFrame:
    """The ten players who earned each medal most often."""
    totals = (
        read_table(spark, folder, "medals_matches_players")
        .where(F.col("player_gamertag").isNotNull() & F.col("count").isNotNull())
        .groupBy("medal_id", "player_gamertag")
        .agg(F.sum("count").cast("bigint").alias("total_count"))
    )
    best = top_n_per_group(
        totals,
        ["medal_id"],
        [F.col("total_count").desc(), F.col("player_gamertag").asc()],
        10,
        salt=F.xxhash64("player_gamertag"),
    )
    return best.select("medal_id", F.col("rank").cast("int"), "player_gamertag", "total_count")


def killing_sprees_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Killing Spree medals and the matches they came from, per player."""
    details, matches, medal_rows = facts(spark, folder)
    sprees = killing_spree_rows(medal_rows, details, matches, read_table(spark, folder, "medals"))
    per_match = (
        sprees.groupBy("player_gamertag", "match_id")
        .agg(F.sum("count").alias("s"))
    )
    return per_match.groupBy("player_gamertag").agg(
        F.sum("s").cast("bigint").alias("total_killing_sprees"),
        F.count(F.lit(1)).alias("matches"),
    )


def medal_profile(medal_rows: DataFrame, medals: DataFrame) -> DataFrame:
    """Per player: rows, total medals, distinct medals and the favourite medal."""
    per_medal = (
        medal_rows.where(F.col("player_gamertag").isNotNull())
        .groupBy("player_gamertag", "medal_id")
        .agg(F.sum("count").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    # The smallest (-total, medal_id) is the largest total, ties to the smallest id.
    favorite = F.when(
        F.col("s").isNotNull(), F.struct((-F.col("s")).alias("neg"), F.col("medal_id"))
    )
    per_player = per_medal.groupBy("player_gamertag").agg(
        F.sum("n").cast("bigint").alias("medal_rows"),
        F.sum("s").cast("bigint").alias("total_medals"),
        F.count("medal_id").alias("distinct_medals"),
        F.min(favorite).alias("fav"),
    ).withColumn("favorite_medal_id", F.col("fav.medal_id"))
    named = lookup(
        per_player, medals.withColumnRenamed("medal_id", "favorite_medal_id"),
        "favorite_medal_id", {"name": "favorite_medal_name"},
    )
    return named.select(
        "player_gamertag",
        "medal_rows",
        "total_medals",
        "distinct_medals",
        "favorite_medal_id",
        "favorite_medal_name",
    )


def player_medal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows, totals, distinct kinds and favourite medal per player."""
    return medal_profile(
        read_table(spark, folder, "medals_matches_players"), read_table(spark, folder, "medals")
    )


def medal_mix_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Medal counts per map pivoted into one column per classification."""
    wide = wide_relation(spark, folder, extra_medal_columns={"classification": "medal_class"})
    known = [value for _, value in MEDAL_CLASSES]
    sums = [
        F.coalesce(F.sum(F.when(F.col("medal_class") == value, F.col("count"))), F.lit(0))
        .cast("bigint")
        .alias(name)
        for name, value in MEDAL_CLASSES
    ]
    other = F.col("medal_class").isNull() | ~F.col("medal_class").isin(known)
    sums.append(
        F.coalesce(F.sum(F.when(other, F.col("count"))), F.lit(0)).cast("bigint").alias("other")
    )
    return wide.groupBy("mapid").agg(*sums)


def medals_per_game_by_playlist(spark: SparkSession, folder: str) -> DataFrame:
    """Mean medals per player game in each playlist, games without medals as zero."""
    details, matches, medal_rows = facts(spark, folder)
    games = (
        details.where(F.col("player_gamertag").isNotNull())
        .select("match_id", "player_gamertag")
        .distinct()
    )
    earned = medal_rows.groupBy("match_id", "player_gamertag").agg(F.sum("count").alias("medals"))
    playlists = matches.select("match_id", "playlist_id").distinct()
    per_game = games.join(earned, ["match_id", "player_gamertag"], "left").join(
        playlists, "match_id"
    )
    return per_game.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("player_games"),
        F.avg(F.coalesce(F.col("medals"), F.lit(0))).alias("medals_per_game"),
    )


def playlist_map_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matches and wide rows per (playlist, map) pair."""
    per_match = (
        wide_relation(spark, folder)
        .groupBy("playlist_id", "mapid", "match_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_match.groupBy("playlist_id", "mapid").agg(
        F.count(F.lit(1)).alias("num_matches"), F.sum("n").cast("bigint").alias("medal_rows")
    )


def playlist_map_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matches per (playlist, map), per playlist, and overall (0 if there are none)."""
    triples = wide_relation(spark, folder).select("playlist_id", "mapid", "match_id").distinct()
    rolled = triples.rollup("playlist_id", "mapid").agg(
        F.count_distinct("match_id").alias("num_matches"), F.grouping_id().alias("g")
    )
    level = (
        F.when(F.col("g") == 0, "playlist_map").when(F.col("g") == 1, "playlist").otherwise("all")
    )
    levels = rolled.select(level.alias("level"), "playlist_id", "mapid", "num_matches")
    # Without matches a rollup has no rows; the overall count is due all the same.
    nothing = spark.range(1).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("playlist_id"),
        F.lit(None).cast("string").alias("mapid"),
        F.lit(0).cast("bigint").alias("num_matches"),
    )
    return (
        levels.unionByName(nothing)
        .groupBy("level", "playlist_id", "mapid")
        .agg(F.max("num_matches").alias("num_matches"))
    )


MEDAL_PAIR_COOCCURRENCE_SQL = """
WITH earned AS (SELECT DISTINCT match_id, player_gamertag, medal_id FROM medals_matches_players
                WHERE player_gamertag IS NOT NULL AND count >= 1)
SELECT a.medal_id AS medal_a, b.medal_id AS medal_b, ea.name AS medal_a_name, eb.name AS medal_b_name,
       COUNT(*) AS player_matches
FROM earned a JOIN earned b
  ON a.match_id = b.match_id AND a.player_gamertag = b.player_gamertag AND a.medal_id < b.medal_id
LEFT JOIN medals ea ON ea.medal_id = a.medal_id
LEFT JOIN medals eb ON eb.medal_id = b.medal_id
GROUP BY 1, 2, 3, 4
"""


def medal_pairs(medal_rows: DataFrame, medals: DataFrame) -> DataFrame:
    """Pairs of medal kinds earned together by one player in one match, with how often.

    A medal counts as earned where its count is at least one; each player
    and match counts once per pair. Pairs come from the block-salted pair
    operator, so a player-match with many medal kinds never lands whole in
    one task.
    """
    earned = medal_rows.where(
        F.col("player_gamertag").isNotNull() & (F.col("count") >= 1)
    ).select("medal_id", F.struct("match_id", "player_gamertag").alias("player_match"))
    pairs = shared_group_counts(earned, "medal_id", "player_match", 1)
    named = lookup(pairs, medals.withColumnRenamed("medal_id", "member_a"), "member_a", {"name": "medal_a_name"})
    named = lookup(named, medals.withColumnRenamed("medal_id", "member_b"), "member_b", {"name": "medal_b_name"})
    return named.select(
        F.col("member_a").alias("medal_a"),
        F.col("member_b").alias("medal_b"),
        "medal_a_name",
        "medal_b_name",
        F.col("shared").alias("player_matches"),
    )


def medal_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Medal kinds that players tend to earn together in the same match."""
    return medal_pairs(
        read_table(spark, folder, "medals_matches_players"), read_table(spark, folder, "medals")
    )


MEDAL_PAIR_LIFT_SQL = """
WITH games AS (SELECT DISTINCT match_id, player_gamertag FROM match_details WHERE player_gamertag IS NOT NULL),
earned AS (SELECT DISTINCT x.match_id, x.player_gamertag, x.medal_id
           FROM medals_matches_players x JOIN games g
             ON g.match_id = x.match_id AND g.player_gamertag = x.player_gamertag
           WHERE x.count >= 1),
single AS (SELECT medal_id, COUNT(*) AS n FROM earned GROUP BY medal_id),
pairs AS (SELECT a.medal_id AS medal_a, b.medal_id AS medal_b, COUNT(*) AS games_both
          FROM earned a JOIN earned b ON a.match_id = b.match_id AND a.player_gamertag = b.player_gamertag
                                     AND a.medal_id < b.medal_id
          GROUP BY 1, 2)
SELECT medal_a, medal_b, a.n AS games_a, b.n AS games_b, games_both,
       CAST(games_both AS DOUBLE) * (SELECT COUNT(*) FROM games) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.medal_id = medal_a JOIN single b ON b.medal_id = medal_b
"""


def medal_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often two medals are earned together in a game than chance predicts."""
    details, _, medal_rows = facts(spark, folder)
    games = details.where("player_gamertag IS NOT NULL").select("match_id", "player_gamertag").distinct()
    earned = (
        medal_rows.where(F.col("count") >= 1)
        .join(games, ["match_id", "player_gamertag"], "left_semi")
        .select("medal_id", F.struct("match_id", "player_gamertag").alias("game"))
        .distinct()
    )
    # Both are read several times.
    target = new_run_folder(spark, "earned-medals")
    earned.write.parquet(target)
    earned = spark.read.schema(earned.schema).parquet(target)
    single = earned.groupBy("medal_id").agg(F.count(F.lit(1)).alias("games")).checkpoint()
    pairs = shared_group_counts(earned, "medal_id", "game", 1)
    for member, games_with in (("member_a", "games_a"), ("member_b", "games_b")):
        pairs = lookup(pairs, single.withColumnRenamed("medal_id", member), member, {"games": games_with})
    lift = F.col("shared").cast("double") * games.count() / (F.col("games_a").cast("double") * F.col("games_b"))
    return pairs.select(
        F.col("member_a").alias("medal_a"), F.col("member_b").alias("medal_b"),
        "games_a", "games_b", F.col("shared").alias("games_both"), lift.alias("lift"),
    )
