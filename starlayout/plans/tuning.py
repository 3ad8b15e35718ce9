"""What storing the facts in buckets and broadcasting the lookups saves."""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from starlayout.operators.joins import lookup
from starlayout.plans.storage import shuffle_count
from starlayout.plans.wide import WIDE_COLUMNS, build_wide, join_player_match, join_player_medals
from starlayout.session import BUCKET_JOIN_SETTINGS, derived_session, new_run_folder
from starlayout.sources.bucketed import BucketedStore, load_match_facts
from starlayout.sources.match_tables import STORED_FACT_SCHEMAS, read_match_tables

BUCKETS = 16
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def _plain(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The match join and the wide relation over unbucketed facts, without any broadcast."""
    tables = read_match_tables(derived_session(spark, NO_BROADCAST), folder)
    target = new_run_folder(spark, "plain-facts")
    stored = {}
    for name, rows in tables.facts().items():
        columns = [column.split()[0] for column in STORED_FACT_SCHEMAS[name].split(", ")]
        rows.select(*columns).write.parquet(f"{target}/{name}")
        stored[name] = rows.sparkSession.read.parquet(f"{target}/{name}")
    games = join_player_match(stored["match_details"], stored["matches"])
    wide = join_player_medals(games, stored["medals_matches_players"])
    for rows, key, prefix in ((tables.medals, "medal_id", "medal"), (tables.maps, "mapid", "map")):
        columns = {"name": f"{prefix}_name", "description": f"{prefix}_description"}
        wide = lookup(wide, rows, key, columns, max_rows=-1)
    return games, wide.select(*WIDE_COLUMNS)


def _tuned(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The same over facts in buckets, with the lookups broadcast."""
    location = new_run_folder(spark, "tuned-facts")
    store = BucketedStore(spark, f"starlayout_tuned_{location.rsplit('-', 1)[-1]}", location, BUCKETS)
    load_match_facts(store, read_match_tables(spark, folder))
    session = derived_session(spark, BUCKET_JOIN_SETTINGS)
    tables = read_match_tables(session, folder)
    details, matches, medal_rows = (
        store.scan(name, session) for name in ("match_details", "matches", "medals_matches_players")
    )
    return join_player_match(details, matches), build_wide(details, matches, medal_rows, tables.medals, tables.maps)


def _steps(plan) -> Iterator:
    """All steps of a plan that has run, as adaptive execution finally arranged them."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _steps(plan.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from _steps(plan.plan())
    else:
        yield plan
        children = plan.children()
        for nth in range(children.size()):
            yield from _steps(children.apply(nth))


def measure(df: DataFrame) -> tuple[int, int, float]:
    """Compute every row and column of ``df``: its rows, bytes written to shuffles, and seconds."""
    started = time.perf_counter()
    execution = df._jdf.queryExecution()
    rows = execution.toRdd().count()
    seconds = time.perf_counter() - started
    written = 0
    for step in _steps(execution.executedPlan()):
        if step.getClass().getSimpleName() == "ShuffleExchangeExec":
            written += step.metrics().apply("shuffleBytesWritten").value()
    return rows, written, seconds


def join_tuning_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide relation with and without the join optimizations, and compare.

    Storing the facts is not measured. The caller's settings stay as they are.
    """
    results = []
    for variant, build in (("plain", _plain), ("tuned", _tuned)):
        games, wide = build(spark, folder)
        rows, written, seconds = measure(wide)
        results.append((variant, rows, shuffle_count(games), written, seconds))
    return spark.createDataFrame(
        results, "variant string, wide_rows bigint, match_join_shuffles int, shuffle_bytes bigint, seconds double"
    )
