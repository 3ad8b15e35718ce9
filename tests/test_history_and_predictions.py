"""Versions of stat lines, ratings held before matches, and forecasts of hourly matches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlayout.plans import history, load, ratings
from starlayout.plans.players import latest_versions
from starlayout.sources.match_tables import read_table
from tests.conftest import assert_same_bag, duck_over, normalized


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_versions_match_sql(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    assert_same_bag(history.stat_line_history(spark, folder), duck_over(folder), history.STAT_LINE_HISTORY_SQL)


def test_the_open_version_is_the_current_line(spark, data_root):
    details = read_table(spark, f"{data_root}/odd", "match_details")
    columns = [*history.KEYS, *history.VALUES]
    current = history.stat_line_versions(details.union(details)).where("valid_to IS NULL").select(columns)
    assert normalized(current.collect()) == normalized(latest_versions(details).select(columns).collect())


def test_values_that_return_start_a_new_version(spark):
    # Deliveries made up for the test: kills 1, 1, null, 1, and an overruled row at the last time.
    rows = [("m", "p", kills, 0, 0, 0, 1, dt.datetime(2016, 1, day)) for kills, day in [(1, 1), (1, 2), (None, 3), (1, 4), (0, 4)]]
    schema = "match_id string, player_gamertag string, " + ", ".join(
        f"{name} int" for name in ("player_total_kills", "player_total_deaths", "player_total_assists", "team_id", "did_win")
    )
    found = history.stat_line_versions(spark.createDataFrame(rows, f"{schema}, ingested_at timestamp")).orderBy("version")
    assert [(r.version, r.player_total_kills, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect()] == [
        (1, 1, 1, 3), (2, None, 3, 4), (3, 1, 4, None),
    ]


def decided(spark, folder):
    return ratings.decided_lines(read_table(spark, folder, "match_details"), read_table(spark, folder, "matches"))


def test_earlier_games_are_counted_and_first_games_start_at_1500(spark, data_root):
    folder = f"{data_root}/odd"
    found = ratings.rating_before_match(spark, folder).toPandas()
    lines = decided(spark, folder).toPandas()
    assert len(found) == len(lines) > 0
    for _, games in found.groupby("player_gamertag"):
        assert (games["match_time"].rank(method="min") - 1 == games["games_before"]).all()
    assert (found.loc[found["games_before"] == 0, "rating_before"] == 1500).all()
    assert (lines.groupby("match_id")["won"].nunique() == 2).all() and (lines.groupby("match_id")["team_id"].nunique() == 2).all()


def test_later_matches_never_change_a_rating(spark, data_root, tmp_path):
    lines = decided(spark, f"{data_root}/sf0.001").persist()
    middle = lines.selectExpr("timestamp_micros(CAST(percentile(unix_micros(match_time), 0.5) AS BIGINT))").first()[0]
    known = ratings.ratings_before(spark, lines, f"{tmp_path}/known").where(F.col("match_time") <= F.lit(middle))
    blind = ratings.ratings_before(spark, lines.where(F.col("match_time") <= F.lit(middle)), f"{tmp_path}/blind")
    assert normalized(known.collect()) == normalized(blind.collect())


def test_higher_rated_teams_win_more_often(spark, data_root):
    folder = f"{data_root}/sf0.01"
    teams = ratings.rating_before_match(spark, folder).groupBy("match_id", "team_id").agg(F.avg("rating_before").alias("rating"))
    winners = decided(spark, folder).where("won = 1").select("match_id", "team_id").distinct().withColumn("won", F.lit(True))
    gaps = teams.join(winners, ["match_id", "team_id"], "left").groupBy("match_id").agg(
        F.sum(F.when(F.col("won"), F.col("rating")).otherwise(-F.col("rating"))).alias("gap")
    )
    assert gaps.where("abs(gap) > 1e-6").select(F.avg((F.col("gap") > 0).cast("int"))).first()[0] > 0.52


def test_forecast_beats_a_flat_one(spark, data_root):
    matches = read_table(spark, f"{data_root}/sf0.1", "matches")
    found = load.match_load_forecast(spark, f"{data_root}/sf0.1").toPandas()
    past = matches.where(F.col("completion_date") < F.lit(load.CUTOFF)).where("playlist_id IS NOT NULL")
    hours = (load.CUTOFF.timestamp() - past.select(F.unix_micros(F.min("completion_date"))).first()[0] / 1e6) / 3600
    flat = dict(past.groupBy("playlist_id").agg(F.count_distinct("match_id") / hours).collect())
    assert len(found) == 672 * len(flat) and (found["expected_matches"] >= 0).all()
    actual = found["actual_matches"]
    assert ((actual - found["expected_matches"]) ** 2).sum() < ((actual - found["playlist_id"].map(flat)) ** 2).sum()


def test_forecast_of_few_matches(spark):
    hour = dt.timedelta(hours=1)
    # Matches made up for the test: two before the cutoff, one delivered twice after it, and unusable ones.
    times = [("a", "m1", -2 * hour), ("a", "m2", -hour), ("a", "m3", hour), ("a", "m3", hour), ("b", "m4", hour), (None, "m5", hour)]
    rows = [(playlist, match, load.CUTOFF + gap) for playlist, match, gap in times] + [("a", "m6", None)]
    matches = spark.createDataFrame(rows, "playlist_id string, match_id string, completion_date timestamp")
    found = load.load_forecast(load.hourly_matches(matches)).toPandas()
    assert set(found["playlist_id"]) == {"a"} and len(found) == 672
    assert found["actual_matches"].sum() == 1
    blind = load.load_forecast(load.hourly_matches(matches.where(F.col("completion_date") < F.lit(load.CUTOFF)))).toPandas()
    assert sorted(blind["expected_matches"]) == sorted(found["expected_matches"])
    assert load.load_forecast(load.hourly_matches(matches.limit(0))).count() == 0
