"""Jobs without an exact SQL statement, checked against brute force or bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from starlayout.plans import estimates, graphs
from starlayout.session import scoped_settings
from tests.conftest import duck_over


def _joined(folder: str) -> pd.DataFrame:
    return duck_over(folder).execute(
        "SELECT d.*, m.mapid, m.playlist_id FROM match_details d "
        "JOIN matches m ON m.match_id = d.match_id"
    ).df()


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_approx_distinct_within_bound(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    joined = _joined(folder).dropna(subset=["mapid", "player_gamertag"])
    exact = joined.groupby("mapid").agg(rows=("match_id", "size"), players=("player_gamertag", "nunique"))
    got = {r.mapid: r for r in estimates.approx_distinct_players_by_map(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for mapid, row in exact.iterrows():
        assert got[mapid].exact_rows == row["rows"]
        allowed = 2 if row["players"] < 40 else 0.05 * row["players"]
        assert abs(got[mapid].approx_players - row["players"]) <= allowed


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_quantiles_within_rank_bound(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    joined = _joined(folder).dropna(subset=["player_total_kills"])
    got = {r.playlist_id: r for r in estimates.approx_kills_quantiles_by_playlist(spark, folder).collect()}
    groups = {k if isinstance(k, str) else None: g for k, g in joined.groupby("playlist_id", dropna=False)}
    assert set(got) == set(groups)
    for key, group in groups.items():
        values = np.sort(group["player_total_kills"].to_numpy())
        n = len(values)
        assert got[key].rows == n
        for q, returned in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == returned)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_frequent_players_bounds(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    details = duck_over(folder).execute(
        "SELECT player_gamertag, COUNT(*) AS n FROM match_details "
        "WHERE player_gamertag IS NOT NULL GROUP BY 1"
    ).df()
    total = details["n"].sum()
    got = {r.player_gamertag: r.approx_rows for r in estimates.frequent_players_sketch(spark, folder).collect()}
    exact = dict(zip(details.player_gamertag, details.n))
    for tag, n in exact.items():
        if n > 0.001 * total:
            assert tag in got
        if n < 0.0005 * total:
            assert tag not in got
    for tag, approx in got.items():
        assert abs(approx - exact[tag]) <= 0.0005 * total


def test_sample_is_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    matches = duck_over(folder).execute(
        "SELECT playlist_id, COUNT(DISTINCT match_id) AS n FROM matches GROUP BY 1"
    ).df()
    rows = estimates.stratified_match_sample(spark, folder).collect()
    ids = [r.match_id for r in rows]
    assert len(ids) == len(set(ids))
    known = set(duck_over(folder).execute("SELECT match_id FROM matches").df().match_id)
    assert set(ids) <= known
    kept = pd.Series([r.playlist_id for r in rows]).value_counts(dropna=False)
    for playlist, n in zip(matches.playlist_id, matches.n):
        got = kept.get(playlist, 0) if isinstance(playlist, str) else kept[kept.index.isna()].sum()
        assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def _components_brute_force(details: pd.DataFrame) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = details.dropna(subset=["player_gamertag"])
    for tag in rows.player_gamertag:
        parent.setdefault(tag, tag)
    for _, group in rows.groupby("match_id"):
        tags = list(group.player_gamertag)
        for other in tags[1:]:
            a, b = find(tags[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for tag in parent:
        members.setdefault(find(tag), []).append(tag)
    return {tag: (min(group), len(group)) for group in members.values() for tag in group}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    details = duck_over(folder).execute("SELECT match_id, player_gamertag FROM match_details").df()
    want = _components_brute_force(details)
    got = {r.player_gamertag: (r.group_id, r.group_size) for r in graphs.connected_player_groups(spark, folder).collect()}
    assert got == want


def test_components_on_small_graph(spark):
    rows = [("m1", "a"), ("m1", "b"), ("m2", "b"), ("m2", "c"), ("m3", "d"), ("m4", "e"),
            ("m4", "e"), ("m5", None), ("m6", "f"), ("m6", "F")]
    details = spark.createDataFrame(rows, "match_id string, player_gamertag string")
    got = {r.player_gamertag: (r.group_id, r.group_size) for r in graphs.player_groups(details).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1),
                   "f": ("F", 2), "F": ("F", 2)}


def _pagerank_brute_force(details: pd.DataFrame, d: float = 0.85) -> dict[str, float]:
    rows = details.dropna(subset=["player_gamertag"])
    rows = rows[rows.did_win.isin([0, 1])]
    nodes = sorted(set(rows.player_gamertag))
    index = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for _, group in rows.groupby("match_id"):
        losers = set(group[group.did_win == 0].player_gamertag)
        winners = set(group[group.did_win == 1].player_gamertag)
        for a in losers:
            for b in winners:
                if a != b:
                    weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = score[out == 0].sum()
        flow = np.zeros(n)
        mask = out > 0
        flow += (score[mask] / out[mask]) @ weights[mask]
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.max(np.abs(new - score) / new) < 1e-13:
            score = new
            break
        score = new
    return dict(zip(nodes, score))


def test_pagerank_matches_power_iteration(spark, data_root):
    folder = f"{data_root}/sf0.001"
    details = duck_over(folder).execute("SELECT match_id, player_gamertag, did_win FROM match_details").df()
    want = _pagerank_brute_force(details)
    got = {r.player_gamertag: r.score for r in graphs.player_win_rank(spark, folder).collect()}
    assert set(got) == set(want)
    for tag, score in want.items():
        assert abs(got[tag] - score) <= 1e-3 * score


def test_pagerank_small_graph_with_self_loss(spark):
    # p lost and won the same match; the self edge must not count.
    rows = [("m1", "p", 0), ("m1", "p", 1), ("m1", "q", 1), ("m2", "q", 0), ("m2", "r", 1),
            ("m3", "r", None), ("m3", None, 0)]
    details = spark.createDataFrame(rows, "match_id string, player_gamertag string, did_win int")
    pdf = pd.DataFrame(rows, columns=["match_id", "player_gamertag", "did_win"])
    want = _pagerank_brute_force(pdf)
    got = {r.player_gamertag: r.score for r in graphs.win_rank(details).collect()}
    assert set(got) == set(want)
    for tag, score in want.items():
        assert abs(got[tag] - score) <= 1e-3 * score


def test_pagerank_rounds_move_numbers_only(spark, monkeypatch):
    rows = [("m1", "p", 0), ("m1", "q", 1), ("m2", "q", 0), ("m2", "p", 1)]
    details = spark.createDataFrame(rows, "match_id string, player_gamertag string, did_win int")
    kind, plans = type(details), []
    checkpoint = kind.checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", noted)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert graphs.win_rank(details).count() == 2
    last_round = plans[-1]
    assert "match_id" not in last_round and "player_gamertag" not in last_round
    # The sums per match and those per player; wins, losses and scores stay in place.
    assert last_round.count("Exchange hashpartitioning") == 2
