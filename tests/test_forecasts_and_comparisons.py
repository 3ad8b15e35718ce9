"""Return forecasts, tuning comparison, overlapping matches and popularity shifts."""

import datetime as dt
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starlayout.plans import overlaps, popularity, returns, tuning
from starlayout.plans.wide import MATCH_MEDAL_WIDE_SQL
from starlayout.sources.match_tables import read_table
from tests.conftest import assert_same_bag, duck_over


def game_times(spark, folder):
    return returns.player_game_times(read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"))


def test_forecast_tells_returning_players_apart(spark, data_root):
    found = returns.player_return_forecast(spark, f"{data_root}/sf0.01").withColumn("label", F.col("returned").cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(found)
    returned, expected = found.agg(F.avg("label"), F.avg("return_probability")).first()
    assert area >= 0.6 and abs(returned - expected) <= 0.15


def test_later_games_never_change_a_forecast(spark, data_root):
    games = game_times(spark, f"{data_root}/sf0.001").persist()
    known = returns.return_forecast(games)
    blind = returns.return_forecast(games.where(F.col("played_at") < F.lit(returns.CUTOFF)))
    pairs = known.join(blind.withColumnRenamed("return_probability", "blind"), "player").collect()
    assert len(pairs) == known.count() == blind.count()
    assert all(abs(row["return_probability"] - row["blind"]) < 1e-9 for row in pairs)


def test_players_are_judged_by_the_four_weeks_after_the_cutoff(spark):
    days = {"back at once": [-1, 0], "back late": [-40, 28], "gone": [-3], "new": [3]}
    rows = [(player, returns.CUTOFF + dt.timedelta(days=day)) for player, when in days.items() for day in when]
    games = spark.createDataFrame(rows, "player string, played_at timestamp")
    found = {row["player"]: row["returned"] for row in returns.return_forecast(games).collect()}
    assert found == {"back at once": True, "back late": False, "gone": False}
    assert returns.return_forecast(games.limit(0)).collect() == []


def test_tuning_saves_shuffles_and_no_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = dict(spark.conf.getAll)
    plain, tuned = tuning.join_tuning_comparison(spark, folder).collect()
    assert dict(spark.conf.getAll) == before
    assert (plain["variant"], tuned["variant"]) == ("plain", "tuned")
    assert (plain["match_join_shuffles"], tuned["match_join_shuffles"]) == (2, 0)
    assert plain["shuffle_bytes"] > tuned["shuffle_bytes"]
    for build in (tuning._plain, tuning._tuned):
        assert_same_bag(build(spark, folder)[1], duck_over(folder), MATCH_MEDAL_WIDE_SQL)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_overlapping_matches_equal_sql(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    assert_same_bag(
        overlaps.overlapping_player_matches(spark, folder), duck_over(folder), overlaps.OVERLAPPING_PLAYER_MATCHES_SQL
    )


def test_overlaps_reach_over_days_but_not_over_shared_ends(spark):
    start = dt.datetime(2016, 3, 1)
    hours = {"long": (0, 80), "a": (1, 2), "b": (2, 3), "same": (2, 3), "late": (80, 81), "next": (50, 79)}
    rows = [("p", name, *(start + dt.timedelta(hours=h) for h in span)) for name, span in hours.items()]
    spans = spark.createDataFrame(rows, "who string, what string, started_at timestamp, ended_at timestamp")
    found = {row["what"]: row["overlaps"] for row in overlaps.overlapping_spans(spans, "who", "what").collect()}
    assert found == {"long": 4, "a": 1, "b": 2, "same": 2, "next": 1}


def best_runs(matches, totals):
    """Every division of the weeks, judged one by one."""
    weeks, found = len(matches), []
    for shifts in (c for n in range(weeks) for c in combinations(range(1, weeks), n)):
        runs = list(zip([0, *shifts], [*shifts, weeks]))
        sums = [(sum(matches[a:b]), sum(totals[a:b])) for a, b in runs]
        found.append((sum((m * log(m / t) if m else 0) - log(weeks) for m, t in sums), runs))
    best = max(score for score, _ in found)
    return min((runs for score, runs in found if score >= best - 1e-6), key=lambda runs: (len(runs), runs))


def test_shifts_equal_brute_force():
    rng = np.random.default_rng(3)
    for weeks in [1, 2, *[8] * 40]:
        totals = rng.integers(50, 400, weeks)
        share = np.repeat(rng.choice([0.0, 0.02, 0.2], 4), 2)[:weeks]
        matches = rng.binomial(totals, share)
        assert popularity.steady_runs(matches, totals) == best_runs(matches, totals)
    assert popularity.steady_runs(np.array([5, 0, 0, 5]), np.array([5, 5, 5, 5])) == best_runs([5, 0, 0, 5], [5] * 4)


def test_runs_cover_all_weeks(spark, data_root):
    matches = read_table(spark, f"{data_root}/odd", "matches")
    rows = popularity.popularity_shifts(matches).orderBy("mapid", "run").collect()
    first, last = min(row["first_week"] for row in rows), max(row["last_week"] for row in rows)
    for before, row in zip([None, *rows], rows):
        if row["run"] == 1:
            assert row["first_week"] == first and (before is None or before["last_week"] == last)
        else:
            assert row["first_week"] > before["last_week"]
    known = matches.where("completion_date IS NOT NULL AND mapid IS NOT NULL").select("match_id", "mapid", F.date_trunc("week", "completion_date"))
    assert sum(row["matches"] for row in rows) == known.distinct().count()
    assert popularity.popularity_shifts(matches.limit(0)).count() == 0
