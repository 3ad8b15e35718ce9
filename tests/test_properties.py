"""Answers that must not move: extra medal rows under fan-out, and the bucket count."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlayout.plans import wide
from tests.conftest import MATCH_TABLES, normalized


def copy_with_extra_medal(source: str, row_index: int, medal_id: int) -> str:
    """A copy of the tables under ``source`` with one more medal row.

    The new row repeats the match and player of an existing medal row, so
    the player already holds a medal in that match.
    """
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in MATCH_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name == "medals_matches_players":
            earned = table.filter(pa.compute.is_valid(table.column("player_gamertag")))
            base = earned.slice(row_index % earned.num_rows, 1)
            extra = base.set_column(
                base.schema.get_field_index("medal_id"),
                "medal_id",
                pa.array([medal_id], type=table.schema.field("medal_id").type),
            )
            table = pa.concat_tables([table, extra])
        os.makedirs(f"{target}/{name}.parquet")
        pq.write_table(table, f"{target}/{name}.parquet/part-0.parquet")
    return target


def answers(spark, folder):
    return [
        normalized(job(spark, folder).collect())
        for job in (wide.avg_kills_per_player, wide.most_played_playlist, wide.most_played_map)
    ]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(row_index=st.integers(min_value=0, max_value=10_000), medal_id=st.integers(1, 2**40))
def test_extra_medal_for_a_medalled_player_changes_no_ranking(spark, data_root, row_index, medal_id):
    folder = f"{data_root}/sf0.001"
    changed = copy_with_extra_medal(folder, row_index, medal_id)
    assert answers(spark, changed) == answers(spark, folder)
