"""Team Elo ratings updated in rating periods, in completion order.

Strictly sequential Elo makes every match wait for the previous match of
each of its players, one long chain that cannot be spread over a cluster.
Elo's periodic form keeps the chain between periods only: within a period
every match is rated from the ratings at the start of the period, each
player's changes are summed, and periods are applied in order. Each period is
then a distributed join and aggregation over that period's rows alone.

Per match, a team's strength is the mean rating of its players and its
opponent's the mean rating of every other player in the match; a player's
expected score is ``1 / (1 + 10 ** ((opponent - team) / 400))`` and the
change is ``k * (won - expected)``. A player's summed changes are divided by
``1 + k * ln(10) / 400 * sum(expected * (1 - expected))``, how much the expected
scores would move meanwhile, so many matches in one period do not overshoot.

Ratings may be kept apart per scope (for instance per game mode): the scope
columns then join the player in the rating key, and every match belongs to
one scope.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayout.sources.bucketed import BucketedStore

#: Rating of a player before their first rated match, and the update step.
INITIAL_RATING = 1500.0
K_FACTOR = 32.0
#: Columns of the stored rating table: rating = INITIAL_RATING + gain; ``step`` counts periods up to the player's latest.
GAINS_DDL = "player STRING, gain DOUBLE, games BIGINT, step INT"


def _gains_ddl(scope: list[str]) -> str:
    return "".join(f"{name} STRING, " for name in scope) + GAINS_DDL


def _period_changes(
    rows: DataFrame, gains: DataFrame, initial: float, k: float, keys: list[str]
) -> DataFrame:
    """Per rating key: summed rating change and games over one period's rows.

    ``gains`` holds (*keys, gain, games) with rating = initial + gain.
    """
    rated = rows.join(gains.select(*keys, "gain"), keys, "left").withColumn(
        "rating", F.lit(initial) + F.coalesce(F.col("gain"), F.lit(0.0))
    )
    # One shuffle by match serves both windows.
    match, team = Window.partitionBy("match_id"), Window.partitionBy("match_id", "team_id")
    strengths = (
        rated.withColumns({"all_sum": F.sum("rating").over(match), "all_n": F.count(F.lit(1)).over(match)})
        .withColumns({"team_sum": F.sum("rating").over(team), "team_n": F.count(F.lit(1)).over(team)})
        .where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull() & (F.col("all_n") > F.col("team_n")))
        .select(
            *keys,
            "won",
            (F.col("team_sum") / F.col("team_n")).alias("own"),
            ((F.col("all_sum") - F.col("team_sum")) / (F.col("all_n") - F.col("team_n"))).alias("opp"),
        )
    )
    expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("opp") - F.col("own")) / F.lit(400.0)))
    uncertainty = F.sum(F.col("expected") * (1 - F.col("expected")))
    damping = 1 + F.lit(k * math.log(10) / 400) * uncertainty
    return (
        strengths.select(*keys, "won", expected.alias("expected"))
        .groupBy(*keys)
        .agg(
            (F.lit(k) * F.sum(F.col("won") - F.col("expected")) / damping).alias("gain"),
            F.count(F.lit(1)).alias("games"),
        )
    )


def periodic_team_elo(
    spark: SparkSession,
    rows: DataFrame,
    work: str,
    initial: float = INITIAL_RATING,
    k: float = K_FACTOR,
    buckets: int | None = None,
    history: str | None = None,
    scope: list[str] | None = None,
) -> DataFrame:
    """Ratings after applying every period of ``rows`` in order.

    With ``history`` set, each step also writes, for every player of the
    period, the rating and games after it to ``history/period=P``
    (overwritten if the step is re-run).

    ``rows`` holds (period, match_id, team_id, player, won) with ``won`` 1.0
    or 0.0, one row per player and match. They are written once to ``work``
    partitioned by period, so each step reads only its own period. The
    driver only walks the list of periods (one per week or day, a bounded
    list); every step is a distributed plan.

    The rating table is a catalog table under ``work`` bucketed on player
    (by default into as many buckets as shuffle partitions). A step shuffles
    only its period's rows into those buckets; the new version is the union
    of the stored gains and the period's changes, summed per player, which
    keeps the bucketing and is written straight into the next version's
    buckets. Each version is durable, so a lost executor costs at most the
    current period; only the latest two versions stay on disk. Returns
    (player, rating, games).

    With ``scope`` columns (strings, constant within a match), ``rows`` also
    carries them and a player holds one rating per scope value; the key is
    then (*scope, player), the table stays bucketed on player, and the
    result and history carry the scope columns first.
    """
    keys = [*(scope or []), "player"]
    ddl = _gains_ddl(scope or [])
    work = work.rstrip("/")
    stored = f"{work}/rows"
    # Range partitioning keeps each task on one or two periods, so a large
    # period is spread over many tasks and the file count stays near the
    # task count.
    rows.repartitionByRange("period", "match_id").write.mode("overwrite").partitionBy("period").parquet(
        stored
    )
    by_period = spark.read.parquet(stored)
    periods = [r[0] for r in by_period.select("period").distinct().orderBy("period").collect()]
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = BucketedStore(
        spark,
        database=f"ratings_{uuid.uuid4().hex[:12]}",
        location=f"{work}/ratings",
        buckets=buckets,
        key="player",
    )
    store.replace("gains", spark.createDataFrame([], ddl), ddl)
    for step, period in enumerate(periods):
        gains = store.scan("gains")
        changes = _period_changes(by_period.where(F.col("period") == period), gains, initial, k, keys)
        moved = changes.withColumn("step", F.lit(step)).repartition(buckets, "player")
        # Hash partitioning on player satisfies grouping on any key that
        # contains player, so the summed version keeps the bucketing.
        updated = (
            gains.unionByName(moved)
            .groupBy(*keys)
            .agg(F.sum("gain").alias("gain"), F.sum("games").alias("games"), F.max("step").alias("step"))
        )
        store.replace("gains", updated, ddl, bucketed_input=True)
        if history is not None:
            after = store.scan("gains").where(F.col("step") == step).dropna(subset=keys)
            after.select(
                *keys, (F.lit(initial) + F.col("gain")).alias("rating"), "games"
            ).write.mode("overwrite").parquet(f"{history.rstrip('/')}/period={period}")
    return store.scan("gains").select(
        *keys, (F.lit(initial) + F.col("gain")).alias("rating"), F.col("games").cast("bigint")
    )
