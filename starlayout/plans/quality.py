"""Data quality of the raw feed: orphans, unknown keys, copies, conflicts, formats.

Checks that relate two fact tables join on ``match_id`` and read the
bucketed store where its columns suffice, so those joins need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.functions.durations import duration_is_valid, duration_seconds
from starlayout.functions.text import fold_name, gamertag_normal_form
from starlayout.operators.joins import fits_broadcast
from starlayout.session import new_run_folder
from starlayout.sources.match_tables import read_table
from starlayout.plans.wide import facts

#: Natural keys of the fact tables, used to find repeated keys.
FACT_KEYS = {
    "matches": ["match_id"],
    "match_details": ["match_id", "player_gamertag"],
    "medals_matches_players": ["match_id", "player_gamertag", "medal_id"],
}

MATCHES_MISSING_FROM_WIDE_SQL = """
WITH ids AS (SELECT DISTINCT match_id FROM matches),
in_wide AS (SELECT DISTINCT d.match_id FROM match_details d
            JOIN medals_matches_players x
              ON x.match_id = d.match_id AND x.player_gamertag = d.player_gamertag),
players AS (SELECT match_id, COUNT(*) AS n FROM match_details GROUP BY match_id)
SELECT i.match_id, CASE WHEN p.n IS NULL THEN 'no_players' ELSE 'no_medals' END AS reason,
       COALESCE(p.n, 0) AS player_rows
FROM ids i LEFT JOIN players p ON p.match_id = i.match_id
WHERE i.match_id NOT IN (SELECT match_id FROM in_wide)
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'details_unknown_match' AS check_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = d.match_id))
         AS orphan_rows
FROM match_details d
UNION ALL
SELECT 'medal_rows_unknown_player', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM match_details d
                        WHERE d.match_id = x.match_id AND d.player_gamertag = x.player_gamertag))
FROM medals_matches_players x
UNION ALL
SELECT 'medal_rows_unknown_medal', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM medals e WHERE e.medal_id = x.medal_id))
FROM medals_matches_players x
UNION ALL
SELECT 'matches_unknown_map', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM maps p WHERE p.mapid = m.mapid))
FROM matches m
UNION ALL
SELECT 'matches_without_players', COUNT(*),
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM match_details d WHERE d.match_id = m.match_id))
FROM matches m
"""

UNKNOWN_LOOKUP_KEYS_SQL = """
SELECT 'medals' AS lookup, CAST(medal_id AS VARCHAR) AS key_value, COUNT(*) AS referencing_rows
FROM medals_matches_players WHERE medal_id NOT IN (SELECT medal_id FROM medals) GROUP BY medal_id
UNION ALL
SELECT 'maps', mapid, COUNT(*) FROM matches
WHERE mapid IS NOT NULL AND mapid NOT IN (SELECT mapid FROM maps) GROUP BY mapid
"""


def _repeated_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))
         AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING COUNT(*) > 1))
         AS repeated_keys"""


REPEATED_FACT_ROWS_SQL = "\nUNION ALL".join(
    _repeated_sql(table, ", ".join(key)) for table, key in FACT_KEYS.items()
)

CONFLICTING_DETAIL_ROWS_SQL = """
SELECT match_id, player_gamertag,
       COUNT(DISTINCT (player_total_kills, player_total_deaths, player_total_assists, team_id, did_win))
         AS versions,
       COUNT(*) AS rows, MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM match_details WHERE player_gamertag IS NOT NULL
GROUP BY match_id, player_gamertag
HAVING COUNT(DISTINCT (player_total_kills, player_total_deaths, player_total_assists, team_id, did_win)) >= 2
"""

MATCH_DURATION_SECONDS_SQL = r"""
SELECT match_id, match_duration,
       CASE WHEN ok THEN COALESCE(CAST(NULLIF(regexp_extract(match_duration, p, 1), '') AS DOUBLE), 0) * 3600
                       + COALESCE(CAST(NULLIF(regexp_extract(match_duration, p, 2), '') AS DOUBLE), 0) * 60
                       + COALESCE(CAST(NULLIF(regexp_extract(match_duration, p, 3), '') AS DOUBLE), 0)
       END AS duration_seconds,
       ok AS valid
FROM (SELECT *, '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?$' AS p,
             COALESCE(regexp_full_match(match_duration,
                      '^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?$')
                      AND length(match_duration) > 2, false) AS ok
      FROM matches) t
"""

LATE_MATCH_QUARANTINE_SQL = """
SELECT match_id, completion_date, ingested_at,
       (epoch_us(ingested_at) - epoch_us(completion_date)) / 3600000000.0 AS lateness_hours
FROM matches
WHERE completion_date IS NOT NULL
  AND epoch_us(ingested_at) - epoch_us(completion_date) > 86400000000
"""


def matches_missing_from_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Matches the wide relation drops, with the reason and their player rows."""
    details, matches, medal_rows = facts(spark, folder)
    ids = matches.select("match_id").distinct()
    in_wide = (
        details.join(medal_rows, ["match_id", "player_gamertag"], "left_semi")
        .select("match_id")
        .distinct()
    )
    players = details.groupBy("match_id").agg(F.count(F.lit(1)).alias("player_rows"))
    missing = ids.join(in_wide, "match_id", "left_anti").join(players, "match_id", "left")
    return missing.select(
        "match_id",
        F.when(F.col("player_rows").isNull(), "no_players").otherwise("no_medals").alias("reason"),
        F.coalesce(F.col("player_rows"), F.lit(0)).cast("bigint").alias("player_rows"),
    )


def _orphans(check: str, rows: DataFrame, keys: DataFrame, on, broadcast_keys: bool = False) -> DataFrame:
    """One row: how many of ``rows`` there are, and how many match no row of ``keys``."""
    present = keys.distinct().withColumn("_hit", F.lit(True))
    if broadcast_keys and fits_broadcast(present):
        present = F.broadcast(present)
    flagged = rows.join(present, on, "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("_hit").isNull()).alias("orphan_rows")
    ).select(F.lit(check).alias("check_name"), "total_rows", "orphan_rows")


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose references lead nowhere, per kind of reference."""
    details, matches, medal_rows = facts(spark, folder)
    medals = read_table(spark, folder, "medals").select("medal_id")
    maps = read_table(spark, folder, "maps").select("mapid")
    checks = [
        _orphans("details_unknown_match", details.select("match_id"), matches.select("match_id"), "match_id"),
        _orphans(
            "medal_rows_unknown_player",
            medal_rows.select("match_id", "player_gamertag"),
            details.select("match_id", "player_gamertag"),
            ["match_id", "player_gamertag"],
        ),
        _orphans("medal_rows_unknown_medal", medal_rows.select("medal_id"), medals, "medal_id", True),
        _orphans("matches_unknown_map", matches.select("mapid"), maps, "mapid", True),
        _orphans("matches_without_players", matches.select("match_id"), details.select("match_id"), "match_id"),
    ]
    combined = checks[0]
    for check in checks[1:]:
        combined = combined.unionByName(check)
    return combined


def unknown_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Medal ids and map ids the facts use but the lookups lack, with row counts."""
    medal_use = (
        read_table(spark, folder, "medals_matches_players")
        .groupBy("medal_id")
        .agg(F.count(F.lit(1)).alias("referencing_rows"))
    )
    map_use = (
        read_table(spark, folder, "matches")
        .where(F.col("mapid").isNotNull())
        .groupBy("mapid")
        .agg(F.count(F.lit(1)).alias("referencing_rows"))
    )
    medals = read_table(spark, folder, "medals").select("medal_id")
    maps = read_table(spark, folder, "maps").select("mapid")
    if fits_broadcast(medals):
        medals = F.broadcast(medals)
    if fits_broadcast(maps):
        maps = F.broadcast(maps)
    unknown_medals = medal_use.join(medals, "medal_id", "left_anti").select(
        F.lit("medals").alias("lookup"),
        F.col("medal_id").cast("string").alias("key_value"),
        "referencing_rows",
    )
    unknown_maps = map_use.join(maps, "mapid", "left_anti").select(
        F.lit("maps").alias("lookup"), F.col("mapid").alias("key_value"), "referencing_rows"
    )
    return unknown_medals.unionByName(unknown_maps)


def repeated_rows(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Rows, distinct rows, repeated rows and repeated keys of one table.

    One shuffle: rows are hash-partitioned on the key, which also groups
    every copy of a full row, so both aggregations run in place.
    """
    copies = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = copies.groupBy(*key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("d").cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("n") > 1, True)).alias("repeated_keys"),
    ).select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).alias("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0))).alias(
            "repeated_rows"
        ),
        "repeated_keys",
    )


def repeated_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies and repeated keys in each fact table."""
    parts = [repeated_rows(read_table(spark, folder, t), t, k) for t, k in FACT_KEYS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def conflicting_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Players with two or more differing stat lines for one match."""
    stats = ["player_total_kills", "player_total_deaths", "player_total_assists", "team_id", "did_win"]
    details = read_table(spark, folder, "match_details").where(F.col("player_gamertag").isNotNull())
    per_version = (
        details.repartition("match_id", "player_gamertag")
        .groupBy("match_id", "player_gamertag", *stats)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ingested_at").alias("f"),
            F.max("ingested_at").alias("l"),
        )
    )
    per_key = per_version.groupBy("match_id", "player_gamertag").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min("f").alias("first_ingested_at"),
        F.max("l").alias("last_ingested_at"),
    )
    return per_key.where(F.col("versions") >= 2)


def gamertag_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normal forms of gamertags written in two or more raw forms.

    Rows are counted per raw tag first; only the distinct tags go through
    the Unicode normal form.
    """
    raw = (
        read_table(spark, folder, "match_details")
        .where(F.col("player_gamertag").isNotNull())
        .groupBy("player_gamertag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    folded = raw.withColumn("normalized_tag", gamertag_normal_form(F.col("player_gamertag")))
    grouped = folded.groupBy("normalized_tag").agg(
        F.count(F.lit(1)).alias("raw_forms"),
        F.sum("n").cast("bigint").alias("rows"),
        F.array_sort(F.collect_list("player_gamertag")).alias("forms"),
    )
    return grouped.where(F.col("raw_forms") >= 2)


def parse_durations(matches: DataFrame) -> DataFrame:
    """match_id, raw duration, seconds (NULL when malformed) and validity."""
    text = F.col("match_duration")
    return matches.select(
        "match_id",
        "match_duration",
        duration_seconds(text).alias("duration_seconds"),
        duration_is_valid(text).alias("valid"),
    )


def match_duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each match's ISO-8601 duration in seconds, malformed values NULL."""
    return parse_durations(read_table(spark, folder, "matches"))


def name_collisions(lookup: DataFrame, lookup_name: str, id_column: str) -> DataFrame:
    """Folded display names held by two or more distinct ids of one lookup."""
    named = lookup.where(F.col("name").isNotNull()).select(
        F.col(id_column).cast("string").alias("id"), "name", fold_name(F.col("name")).alias("folded_name")
    )
    exact = named.groupBy("folded_name", "name").agg(F.count_distinct("id").alias("ids_per_name"))
    per_fold = named.groupBy("folded_name").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.array_sort(F.collect_set("name")).alias("raw_names"),
    )
    exact_flag = exact.groupBy("folded_name").agg(
        (F.max("ids_per_name") >= 2).alias("exact_collision")
    )
    return (
        per_fold.where(F.size("ids") >= 2)
        .join(exact_flag, "folded_name")
        .select(F.lit(lookup_name).alias("lookup"), "folded_name", "ids", "raw_names", "exact_collision")
    )


def lookup_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Display names shared by several medal or map ids, exactly or after folding."""
    return name_collisions(read_table(spark, folder, "medals"), "medals", "medal_id").unionByName(
        name_collisions(read_table(spark, folder, "maps"), "maps", "mapid")
    )


def split_late_matches(matches: DataFrame, target: str, allowed_hours: int = 24) -> DataFrame:
    """Write on-time match rows to ``target/main`` and late ones to ``target/late``.

    A row is late when it was ingested more than ``allowed_hours`` after the
    match completed; rows without a completion time are on time. Both
    tables come from one pass over the input, written once and split by
    folder, so main plus late is always the input. Returns the late rows
    with their lateness in hours.
    """
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("completion_date")
    late = F.coalesce(delay_us > F.lit(allowed_hours * 3_600_000_000), F.lit(False))
    routed = matches.withColumn("route", F.when(late, "late").otherwise("main"))
    routed.write.mode("overwrite").partitionBy("route").parquet(target)
    stored = matches.sparkSession.read.schema(routed.schema).parquet(target)
    return stored.where(F.col("route") == "late").select(
        "match_id",
        "completion_date",
        "ingested_at",
        ((F.unix_micros("ingested_at") - F.unix_micros("completion_date")) / F.lit(3_600_000_000.0)).alias(
            "lateness_hours"
        ),
    )


def late_match_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows ingested more than a day after the match ended, kept apart."""
    return split_late_matches(
        read_table(spark, folder, "matches"), new_run_folder(spark, "late-matches")
    )
