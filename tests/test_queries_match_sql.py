"""Every job with an SQL statement of its result returns the same bag of rows.

Runs over the smallest data set and over the copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from starlayout.plans import  medals
from starlayout.plans import timelines
from tests.conftest import assert_same_bag, duck_over

TIMELINE_CASES = {
    "player_sessions": (timelines.player_sessions, timelines.PLAYER_SESSIONS_SQL),
    "cumulative_kills": (timelines.cumulative_kills, timelines.CUMULATIVE_KILLS_SQL),
    "player_win_streaks": (timelines.player_win_streaks, timelines.PLAYER_WIN_STREAKS_SQL),
    "playlist_transitions": (timelines.playlist_transitions, timelines.PLAYLIST_TRANSITIONS_SQL),
    "rolling_kill_form": (timelines.rolling_kill_form, timelines.ROLLING_KILL_FORM_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(TIMELINE_CASES))
def test_timeline_matches_sql(spark, data_root, data_set, name):
    job, sql = TIMELINE_CASES[name]
    folder = f"{data_root}/{data_set}"
    assert_same_bag(job(spark, folder), duck_over(folder), sql)
