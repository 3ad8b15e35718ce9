"""Session helpers: scoped settings and the shared folder for written state.

Jobs never use machine-local scratch space. Everything they write (bucketed
tables, layouts, checkpoints, stream state) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

#: Settings for joins of the bucketed fact tables: no automatic broadcast (the
#: lookups are broadcast explicitly after a size check), and a join on
#: (match_id, player_gamertag) may reuse the bucketing on match_id alone.
BUCKET_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.enabled": "true",
}


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[SparkSession]:
    """Apply runtime SQL settings for the duration of a block, then restore them.

    Settings are read when a plan is executed, so every action that must see
    them has to run inside the block.
    """
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield spark
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def derived_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """A child session with the caller's settings and, on top, its own.

    It shares the catalog and cluster. DataFrames built on it keep its
    settings whenever they are executed, while the caller's session stays
    untouched.
    """
    child = spark.newSession()
    own = {key: value for key, value in spark.conf.getAll.items() if spark.conf.isModifiable(key)}
    for key, value in {**own, **settings}.items():
        child.conf.set(key, value)
    return child


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when it is not configured: a machine-local fallback would lose data
    when an executor or the driver host goes away.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/starlayout/{purpose}-{uuid.uuid4().hex[:12]}"
