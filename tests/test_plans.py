"""Physical plans: the bucketed joins need no shuffle, lookups are broadcast."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starlayout.plans import players, wide
from starlayout.sources import match_tables
from starlayout.sources.match_tables import read_table


def plan_text(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(wide.most_played_playlist(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        columns = {field.split(":")[0] for field in schema.split(",")}
        assert columns <= {"match_id", "player_gamertag", "playlist_id"}


@pytest.mark.parametrize("job", [players.match_scoreboard, players.avg_kills_all_games])
def test_shuffles_of_large_tables_start_with_more_partitions(spark, data_root, monkeypatch, job):
    folder = f"{data_root}/sf0.001"
    usual = job(spark, folder)
    monkeypatch.setattr(match_tables, "PARTITION_BYTES", 1 << 10)
    many = job(spark, folder)
    partitions = [{int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan_text(df))} for df in (usual, many)]
    assert partitions[0] == {8} and min(partitions[1]) > 8
    assert many.count() == usual.count() and many.exceptAll(usual).isEmpty()
