"""Weeks in which a map's share of all matches changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.functions.calendar import utc_week_start
from starlayout.sources.match_tables import read_table

#: Divisions whose likelihoods differ by less count as equally good.
TOLERANCE = 1e-6


def steady_runs(matches: np.ndarray, totals: np.ndarray) -> list[tuple[int, int]]:
    """Divide weeks into runs of steady share, as (first, past the last) week of each.

    The best division has the greatest likelihood, less the logarithm of the
    number of weeks for every run. Among equals, the one with fewest runs and
    then with the earliest shifts is taken.
    """
    weeks = len(matches)
    m, t = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (matches, totals))
    count, total = m[None, :] - m[:, None], t[None, :] - t[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(count > 0, count * np.log(count / total), 0.0) - np.log(weeks)
    gain[np.tril_indices(weeks + 1)] = -np.inf
    # best[k][i]: the most that k runs from week i to the end can reach.
    best = [np.where(np.arange(weeks + 1) == weeks, 0.0, -np.inf)]
    for _ in range(weeks):
        best.append((gain + best[-1]).max(axis=1))
    reached = np.array([row[0] for row in best])
    enough = reached.max() - TOLERANCE
    left = int(np.argmax(reached >= enough))
    runs, start, so_far = [], 0, 0.0
    while left:
        left -= 1
        end = int(np.argmax(so_far + gain[start] + best[left] >= enough))
        so_far += gain[start, end]
        runs.append((start, end))
        start = end
    return runs


def popularity_shifts(matches: DataFrame) -> DataFrame:
    """One row per map and run of weeks in which its share of all matches was steady.

    Returns ``mapid``, ``run`` from 1, ``first_week`` and ``last_week`` as
    Mondays, ``matches`` and ``share``. Matches without an end or a map are left
    out. Spark counts the matches; a task then sees one map's weeks at a time,
    whose number depends on the time covered, not on the traffic.
    """
    known = matches.where("completion_date IS NOT NULL AND mapid IS NOT NULL")
    weekly = known.groupBy("mapid", utc_week_start("completion_date").alias("week")).agg(
        F.count_distinct("match_id").alias("matches")
    ).checkpoint()
    # One row per week, which every map's task needs.
    totals = weekly.groupBy("week").agg(F.sum("matches").alias("total")).orderBy("week").toPandas()

    def runs(key: tuple[str], found: pd.DataFrame) -> pd.DataFrame:
        weeks = totals.merge(found, "left", on="week").fillna({"matches": 0})
        out = []
        for nth, (start, end) in enumerate(steady_runs(weeks["matches"].to_numpy(), weeks["total"].to_numpy()), 1):
            part = weeks.iloc[start:end]
            count, total = int(part["matches"].sum()), int(part["total"].sum())
            out.append((key[0], nth, part["week"].iloc[0], part["week"].iloc[-1], count, count / total))
        return pd.DataFrame(out, columns=["mapid", "run", "first_week", "last_week", "matches", "share"])

    return weekly.groupBy("mapid").applyInPandas(
        runs, "mapid string, run int, first_week date, last_week date, matches bigint, share double"
    )


def map_popularity_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each map's popularity changed lastingly, apart from chance and overall traffic."""
    return popularity_shifts(read_table(spark, folder, "matches"))
