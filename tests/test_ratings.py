"""Periodic team Elo against a direct pandas computation and a hand-worked case."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest

from starlayout.operators.ratings import INITIAL_RATING, K_FACTOR, _period_changes, periodic_team_elo
from starlayout.plans.players import latest_versions
from starlayout.plans.ratings import (
    PERIOD_DAYS,
    player_rating_by_mode,
    player_rating_elo,
    player_rating_history,
    rated_rows,
)
from starlayout.sources.match_tables import read_table


def brute_force_elo(rows: pd.DataFrame, history: list | None = None) -> dict[str, tuple[float, int]]:
    """Walk the periods in order, rating every match of a period from its start."""
    ratings: dict[str, float] = {}
    games: dict[str, int] = {}
    for period, period_rows in rows.sort_values("period").groupby("period", sort=True):
        start = dict(ratings)
        changes: dict[str, float] = {}
        spread: dict[str, float] = {}
        for _, match in period_rows.groupby("match_id"):
            r = match.assign(rating=[start.get(p, INITIAL_RATING) for p in match["player"]])
            for team_id, team in r.groupby("team_id"):
                others = r[r["team_id"] != team_id]
                if others.empty:
                    continue
                own, opp = team["rating"].mean(), others["rating"].mean()
                expected = 1.0 / (1.0 + 10.0 ** ((opp - own) / 400.0))
                for player, won in zip(team["player"], team["won"]):
                    changes[player] = changes.get(player, 0.0) + K_FACTOR * (won - expected)
                    spread[player] = spread.get(player, 0.0) + expected * (1 - expected)
                    games[player] = games.get(player, 0) + 1
        for player, change in changes.items():
            change /= 1 + K_FACTOR * math.log(10) / 400 * spread[player]
            ratings[player] = ratings.get(player, INITIAL_RATING) + change
            if history is not None:
                history.append((player, int(period), ratings[player], games[player]))
    return {p: (ratings[p], games[p]) for p in ratings}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_ratings_match_brute_force(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    got = {
        r["player_gamertag"]: (r["rating"], r["games"])
        for r in player_rating_elo(spark, folder).collect()
    }
    rows = rated_rows(
        read_table(spark, folder, "match_details"), read_table(spark, folder, "matches")
    ).toPandas()
    want = brute_force_elo(rows)
    assert set(got) == set(want)
    for player, (rating, played) in want.items():
        assert got[player][1] == played
        assert got[player][0] == pytest.approx(rating, abs=1e-6)


def test_two_player_match_moves_fifteen_points(spark):
    # Made-up match for the test: one winner, one loser, both unrated.
    rows = spark.createDataFrame(
        [(0, "m1", 0, "winner", 1.0), (0, "m1", 1, "loser", 0.0)],
        "period int, match_id string, team_id int, player string, won double",
    )
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r["player"]: r["rating"] for r in periodic_team_elo(spark, rows, work).collect()}
    assert got == {"winner": pytest.approx(1515.2956, abs=1e-3), "loser": pytest.approx(1484.7044, abs=1e-3)}


def test_a_period_is_shuffled_once_by_match(spark):
    rows = spark.range(8).selectExpr(
        "concat('m', id div 2) match_id", "int(id % 2) team_id", "concat('p', id) player", "double(id % 2) won"
    )
    gains = spark.range(3).selectExpr("concat('p', id) player", "double(id) gain", "1L games")
    changes = _period_changes(rows, gains, INITIAL_RATING, K_FACTOR, ["player"])
    assert changes.count() == 8
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("hashpartitioning(match_id") == 1


def test_rated_rows_use_current_stat_line(spark, data_root):
    folder = f"{data_root}/odd"
    details = read_table(spark, folder, "match_details")
    rows = rated_rows(details, read_table(spark, folder, "matches"))
    keys = rows.groupBy("match_id", "player").count()
    assert keys.where("count > 1").count() == 0
    assert rows.count() <= latest_versions(details).count()


def test_history_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = rated_rows(
        read_table(spark, folder, "match_details"), read_table(spark, folder, "matches")
    ).toPandas()
    want: list = []
    brute_force_elo(rows, want)
    got = player_rating_history(spark, folder).collect()
    assert len(got) == len(want)
    expected = {(p, period): (r, g) for p, period, r, g in want}
    epoch = pd.Timestamp("1970-01-01").date()
    for row in got:
        period = (row["period_start"] - epoch).days // PERIOD_DAYS
        rating, played = expected[(row["player_gamertag"], period)]
        assert row["games"] == played
        assert row["rating"] == pytest.approx(rating, abs=1e-6)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_ratings_by_mode_match_brute_force_per_mode(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    got = {
        (r["game_mode"], r["player_gamertag"]): (r["rating"], r["games"])
        for r in player_rating_by_mode(spark, folder).collect()
    }
    rows = rated_rows(
        read_table(spark, folder, "match_details"),
        read_table(spark, folder, "matches"),
        with_mode=True,
    ).toPandas()
    assert rows.groupby("match_id")["mode"].nunique().max() == 1
    want = {}
    for mode, mode_rows in rows.groupby("mode"):
        for player, value in brute_force_elo(mode_rows.drop(columns="mode")).items():
            want[(mode, player)] = value
    assert set(got) == set(want)
    for key, (rating, played) in want.items():
        assert got[key][1] == played
        assert got[key][0] == pytest.approx(rating, abs=1e-6)


def test_scoped_ratings_keep_modes_apart(spark):
    # Made-up matches for the test: the same two players meet in two modes.
    rows = spark.createDataFrame(
        [
            (0, "m1", 0, "a", 1.0, "x"),
            (0, "m1", 1, "b", 0.0, "x"),
            (0, "m2", 0, "a", 0.0, "y"),
            (0, "m2", 1, "b", 1.0, "y"),
        ],
        "period int, match_id string, team_id int, player string, won double, mode string",
    )
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {
        (r["mode"], r["player"]): r["rating"]
        for r in periodic_team_elo(spark, rows, work, scope=["mode"]).collect()
    }
    assert got == {
        ("x", "a"): pytest.approx(1515.2956, abs=1e-3),
        ("x", "b"): pytest.approx(1484.7044, abs=1e-3),
        ("y", "a"): pytest.approx(1484.7044, abs=1e-3),
        ("y", "b"): pytest.approx(1515.2956, abs=1e-3),
    }
