"""Jobs on a few rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

import pytest

from starlayout.plans import medals, quality, wide
from starlayout.session import derived_session, new_run_folder
from starlayout.sources.bucketed import BucketedStore, buckets_for, match_store
from starlayout.sources.match_tables import RAW_FACT_SCHEMAS, read_table

TABLES = {
    "matches": """
        ('m1', 'mapA', 'pl1', TIMESTAMP '2016-01-01'), ('m2', 'mapA', 'pl1', TIMESTAMP '2016-01-02'),
        ('m3', 'mapB', 'pl2', TIMESTAMP '2016-01-03'), ('m4', 'mapX', 'pl2', TIMESTAMP '2016-01-04'),
        ('m5', 'mapB', 'pl2', TIMESTAMP '2016-01-05'), ('m6', NULL, NULL, NULL),
        ('m7', 'mapA', 'pl3', TIMESTAMP '2016-01-07')
        AS t(match_id, mapid, playlist_id, completion_date)""",
    "match_details": """
        ('m1', 'ann', 10, 2), ('m2', 'ann', 2, 7), ('m4', 'ann', 6, 6), ('m1', 'bob', 4, 5),
        ('m3', 'bob', 8, 1), ('m2', 'bob', 0, 9), ('m5', 'dee', 20, 0), ('m3', 'cy', NULL, 3),
        ('m6', 'cy', NULL, 4), ('m9', 'eve', 5, 5), ('m1', NULL, 3, 3)
        AS t(match_id, player_gamertag, player_total_kills, player_total_deaths)""",
    "medals_matches_players": """
        ('m1', 'ann', 1, 2), ('m1', 'ann', 2, 1), ('m1', 'ann', 3000000000, 1), ('m2', 'ann', 1, 1),
        ('m4', 'ann', 1, 1), ('m1', 'bob', 2, 3), ('m3', 'bob', 1, 4), ('m3', 'cy', 99, 1),
        ('m6', 'cy', 4, 5), ('m9', 'eve', 1, 7), ('m1', NULL, 1, 9)
        AS t(match_id, player_gamertag, medal_id, count)""",
    "medals": """
        (1L, 'Killing Spree', 'five in a row'), (2L, 'Headshot', NULL), (4L, 'killing spree', 'wrong case'),
        (5L, 'Unused', 'never earned'), (3000000000L, 'Killing Spree', 'same name')
        AS t(medal_id, name, description)""",
    "maps": """
        ('mapA', 'Alpha', 'first'), ('mapB', 'Alpha', 'same name'), ('mapC', 'Gamma', 'never played')
        AS t(mapid, name, description)""",
}


def write_tables(spark, folder: str, keep: str = "true", mode: str = "errorifexists") -> None:
    """Write the rows above with the declared columns, missing ones as NULL."""
    for name, values in TABLES.items():
        rows = spark.sql(f"SELECT * FROM VALUES {values}")
        if name in RAW_FACT_SCHEMAS:
            rows = rows.where(keep)
            for field in spark.createDataFrame([], RAW_FACT_SCHEMAS[name]).schema:
                value = f"CAST({field.name if field.name in rows.columns else 'NULL'} AS {field.dataType.simpleString()})"
                rows = rows.selectExpr(*[c for c in rows.columns if c != field.name], f"{value} AS {field.name}")
        rows.write.mode(mode).parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder(spark) -> str:
    path = new_run_folder(spark, "known-answers")
    write_tables(spark, path)
    return path


def test_rankings_undo_the_repeats_of_the_joins(spark, folder):
    assert wide.match_medal_wide(spark, folder).count() == 9
    assert [tuple(r) for r in wide.avg_kills_per_player(spark, folder).collect()] == [
        ("ann", 6.0), ("bob", 6.0), ("cy", None),
    ]
    assert [tuple(r) for r in wide.most_played_playlist(spark, folder).collect()] == [
        ("pl1", 2), ("pl2", 2), (None, 1),
    ]
    assert [tuple(r) for r in wide.most_played_map(spark, folder).collect()] == [
        ("mapA", "Alpha", 2), ("mapB", "Alpha", 1), ("mapX", None, 1), (None, None, 1),
    ]
    assert [tuple(r) for r in wide.killing_sprees_by_map(spark, folder).collect()] == [
        ("mapA", "Alpha", 4), ("mapB", "Alpha", 4), ("mapX", None, 1),
    ]


def test_reports_keep_their_rows_when_tables_are_empty(spark):
    path = new_run_folder(spark, "empty-tables")
    write_tables(spark, path, keep="false")
    report = quality.referential_integrity_report(spark, path).collect()
    assert len(report) == 5 and all(r["total_rows"] == r["orphan_rows"] == 0 for r in report)
    assert [tuple(r) for r in medals.playlist_map_rollup(spark, path).collect()] == [("all", None, None, 0)]


def test_failed_load_keeps_the_table_and_new_loads_keep_old_results(spark):
    store = BucketedStore(spark, "known_answers", new_run_folder(spark, "store"), buckets=2)
    store.replace("t", spark.sql("SELECT 'a' AS match_id, 1 AS v"), "match_id string, v int")
    first = store.scan("t")
    with pytest.raises(Exception):
        store.replace("t", spark.sql("SELECT 'b' AS match_id, raise_error('broken') AS v"), "match_id string, v int")
    assert [tuple(r) for r in store.scan("t").collect()] == [("a", 1)]
    store.replace("t", spark.sql("SELECT 'b' AS match_id, 2 AS v"), "match_id string, v int")
    assert [tuple(r) for r in first.collect()] == [("a", 1)]
    assert [tuple(r) for r in store.scan("t").collect()] == [("b", 2)]
    assert store.bucket_count("t") == 2


def test_co_located_join_sees_replaced_files_and_buckets_grow(spark, folder):
    before = wide.player_match_join(spark, folder).count()
    write_tables(spark, folder, keep="match_id = 'm1'", mode="overwrite")
    assert (before, wide.player_match_join(spark, folder).count()) == (10, 3)
    assert match_store(spark, folder, bucket_bytes=100).buckets > match_store(spark, folder).buckets == 16


def test_child_sessions_keep_the_callers_settings(spark):
    caller = spark.newSession()
    caller.conf.set("spark.sql.shuffle.partitions", "77")
    caller.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    child = derived_session(caller, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "77"
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert caller.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def test_a_bucket_fits_into_the_memory_of_a_task():
    # Joining medals took some 40 bytes of memory for each byte of the source files.
    source = 6 << 30
    assert 40 * source / buckets_for(source) <= 1 << 30
    assert buckets_for(0) == 16


def test_joining_players_to_matches_stores_no_medals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    store = match_store(spark, folder, bucket_bytes=200_000, names=("match_details", "matches"))
    assert not spark.catalog.tableExists(store.qualified("medals_matches_players"))
    assert match_store(spark, folder, bucket_bytes=200_000) is store
    assert store.scan("medals_matches_players").count() == read_table(spark, folder, "medals_matches_players").count()


def test_buckets_are_written_without_sorting_rows(spark, monkeypatch):
    folder = new_run_folder(spark, "unsorted-test")
    store = BucketedStore(spark, f"unsorted_{folder.rsplit('-', 1)[-1]}", folder, buckets=16, key="id")
    settings = []
    kind = type(spark.range(1).write)
    insert = kind.insertInto

    def noted(writer, *args, **kwargs):
        settings.append(spark.conf.get("spark.sql.optimizer.plannedWrite.enabled"))
        return insert(writer, *args, **kwargs)

    monkeypatch.setattr(kind, "insertInto", noted)
    # One task with more buckets than it may keep open.
    store.replace("numbers", spark.range(0, 1000, 1, 1), "id BIGINT", bucketed_input=True)
    assert settings == ["false"]
    assert sorted(row.id for row in store.scan("numbers").collect()) == list(range(1000))
    assert store.scan("numbers").where("id = 7").count() == 1
