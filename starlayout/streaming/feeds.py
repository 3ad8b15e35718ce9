"""Stream sources and sinks for the match feed.

A feed is a folder that receives Parquet files as data arrives; the file
source reads them in arrival order and records which files each micro-batch
took in the query's checkpoint, so a restarted query resumes exactly after
the last committed batch.

Results leave a streaming query through :class:`BatchLog`: every
micro-batch's output is written to its own folder ``batch_id=N`` and a
retried batch overwrites its own folder, so output is exactly-once even when
a batch is re-run after a failure. Partial files of an interrupted write
never become visible, because Spark's file commit moves them into place only
when the write job commits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starlayout.session import derived_session

#: Settings of the session that runs stateful stream jobs: state kept in
#: RocksDB on local disk and snapshotted into the checkpoint, so state can
#: outgrow executor memory.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for stream jobs, sharing the cluster and catalog.

    ``state_partitions`` fixes the number of state partitions of a new
    stateful query (it cannot change after the first run of a checkpoint).
    """
    partitions = {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(state_partitions)}
    return derived_session(spark, STREAM_SETTINGS | partitions)


def read_feed(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` in arrival order.

    Only the declared columns are kept, so a feed laid out in partition
    folders (``day=...``) streams the same rows as a flat one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    declared = schema.fieldNames() if isinstance(schema, StructType) else spark.createDataFrame([], schema).columns
    return reader.parquet(path).select(*declared)


class BatchLog:
    """Exactly-once output of a streaming query: one folder per micro-batch."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every batch's rows with its ``batch_id``."""
        full = StructType(list(self.schema.fields) + [StructField("batch_id", LongType())])
        return spark.read.schema(full).option("basePath", self.path).parquet(self.path)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All output rows, as appended."""
        return self.read(spark).drop("batch_id")

    def current(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """The latest row per key, for queries that emit updated keys.

        Planned as a hash aggregate keeping the row of the highest batch per
        key, merged map-side before the shuffle.
        """
        values = [c for c in self.schema.fieldNames() if c not in keys]
        latest = (
            self.read(spark)
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        )
        return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(
    writer: DataStreamWriter, checkpoint: str, on_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Process everything the source holds now, in micro-batches, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def start(
    writer: DataStreamWriter, checkpoint: str, on_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Start a query that keeps polling the source until stopped."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(processingTime="0 seconds")
        .start()
    )
