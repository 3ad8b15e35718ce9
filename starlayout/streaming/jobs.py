"""Stream jobs over the match feed.

Each job is a streaming plan plus a runner. The plans are ordinary
Structured Streaming DataFrames (deduplication and aggregations keep their
state in the checkpointed state store); the runners process what the feed
holds, write every micro-batch through an exactly-once :class:`BatchLog` and
return the resulting table. Restarting a runner on the same checkpoint
resumes after the last committed micro-batch, neither losing nor repeating
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from starlayout.functions.calendar import utc_date, utc_hour_start
from starlayout.plans.wide import killing_sprees_per_map
from starlayout.session import BUCKET_JOIN_SETTINGS
from starlayout.sources.bucketed import match_store
from starlayout.sources.match_tables import RAW_FACT_SCHEMAS, read_table
from starlayout.streaming.feeds import BatchLog, read_feed, run_to_end, start, stream_session

#: Columns and types of the feed files of each fact table.
FEED_SCHEMAS = RAW_FACT_SCHEMAS


# ----------------------------------------------------------------- plans


def hourly_distinct_matches(stream: DataFrame) -> DataFrame:
    """Distinct matches per UTC hour of completion and playlist, updated per batch.

    A (hour, playlist, match) triple is counted once however often it is
    delivered; late rows update the hour they belong to.
    """
    triples = stream.where(F.col("completion_date").isNotNull()).select(
        utc_hour_start("completion_date").alias("window_start"),
        "playlist_id",
        "match_id",
    )
    return (
        triples.dropDuplicates(["window_start", "playlist_id", "match_id"])
        .groupBy("window_start", "playlist_id")
        .agg(F.count(F.lit(1)).alias("num_matches"))
    )


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 256-bit digest of every column of a row, NULLs included.

    Timestamps enter as exact microseconds, so rows differing anywhere get
    different digests; deduplicating on the digest keeps 32 bytes of state
    per distinct row instead of the row itself.
    """
    fields = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256))


def distinct_kill_totals(stream: DataFrame) -> DataFrame:
    """Per player: distinct rows seen and their summed kills, ignoring re-deliveries."""
    rows = stream.where(F.col("player_gamertag").isNotNull())
    distinct = rows.withColumn("fingerprint", row_fingerprint(stream)).dropDuplicates(["fingerprint"])
    return distinct.groupBy("player_gamertag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("player_total_kills").cast("bigint").alias("total_kills"),
    )


# --------------------------------------------------------------- runners


def run_appending(plan: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run an append-mode plan over the whole feed; return every row it emitted."""
    log = BatchLog(out, plan.schema)
    run_to_end(plan.writeStream.outputMode("append"), checkpoint, log.write)
    return log.rows(plan.sparkSession)


def run_updating(plan: DataFrame, keys: list[str], out: str, checkpoint: str) -> DataFrame:
    """Run an update-mode aggregation over the whole feed; return its current table."""
    log = BatchLog(out, plan.schema)
    run_to_end(plan.writeStream.outputMode("update"), checkpoint, log.write)
    return log.current(plan.sparkSession, keys)


def start_ingest(stream: DataFrame, out: str, checkpoint: str):
    """Start storing every streamed row once under ``out``; returns the running query.

    The query checkpoint records each committed micro-batch, a retried
    batch overwrites its own folder, and a restart resumes after the last
    commit, so every input row ends up stored exactly once.
    """
    log = BatchLog(out, stream.schema)
    return start(stream.writeStream, checkpoint, log.write)


def ingest_to_end(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Store everything the feed holds (resuming a stopped run); return the stored rows."""
    log = BatchLog(out, stream.schema)
    run_to_end(stream.writeStream, checkpoint, log.write)
    return log.rows(stream.sparkSession)


class FirstDeliveries:
    """Each key of a feed stored once, as its earliest row of the first batch that brings it.

    A batch is reduced to one row per new key and written to its own folder;
    keys that earlier batches stored are left out, for which only the key
    column is read back. Re-running a batch looks at the same earlier batches
    and replaces its own folder, so a restart neither loses nor repeats a key.
    """

    def __init__(self, out: str, schema: StructType, key: str, order: str) -> None:
        self.log = BatchLog(out, schema)
        self.key = key
        self.order = order

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        names = batch.columns
        rows = (
            batch.groupBy(F.col(self.key).alias("_key"))
            .agg(F.min_by(F.struct(*names), F.struct(self.order, F.xxhash64(*names))).alias("first"))
            .select("first.*")
        )
        if batch_id > 0:
            passed = self.log.read(batch.sparkSession).where(F.col("batch_id") < batch_id)
            rows = rows.join(passed.select(self.key), self.key, "left_anti")
        self.log.write(rows.select(*names), batch_id)


class DailyMapCounts:
    """Daily distinct-match counts per map, kept current batch by batch.

    Two tables under ``out``: ``seen`` holds each distinct (day, mapid,
    match_id) once per batch that delivered it, partitioned by day and
    batch; ``counts`` holds the answer partitioned by day. A batch writes
    its own ``seen`` rows, then recounts only the days it touched (the
    partition filter on day is resolved from the batch's days at run time)
    and overwrites just those day partitions of ``counts``. Re-running a
    batch rewrites the same folders, so it is idempotent.
    """

    def __init__(self, out: str) -> None:
        self.seen = f"{out.rstrip('/')}/seen"
        self.counts = f"{out.rstrip('/')}/counts"
        self.seen_schema = "mapid string, match_id string, day date, batch_id bigint"
        self.counts_schema = "mapid string, num_matches bigint, day date"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (
            batch.where(F.col("completion_date").isNotNull())
            .select(
                "mapid",
                "match_id",
                utc_date("completion_date").alias("day"),
            )
            .distinct()
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        (
            fresh.hint("rebalance", F.col("day"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(self.seen)
        )
        touched = spark.read.schema(self.seen_schema).parquet(self.seen).where(
            F.col("batch_id") == batch_id
        ).select("day").distinct()
        seen = spark.read.schema(self.seen_schema).parquet(self.seen)
        recount = (
            seen.join(F.broadcast(touched), "day", "left_semi")
            .select("day", "mapid", "match_id")
            .distinct()
            .groupBy("day", "mapid")
            .agg(F.count(F.lit(1)).alias("num_matches"))
        )
        (
            recount.select("mapid", "num_matches", "day")
            .hint("rebalance", F.col("day"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.counts)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.counts_schema).parquet(self.counts).select(
            "day", "mapid", "num_matches"
        )


def maintain_daily_map_counts(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Bring the daily map counts up to date with the feed; return the stored table."""
    table = DailyMapCounts(out)
    run_to_end(stream.writeStream, checkpoint, table.apply)
    return table.read(stream.sparkSession)


# ------------------------------------------------------------ feed jobs


def _stream(spark: SparkSession, feed: str, table: str, files_per_batch: int | None) -> DataFrame:
    return read_feed(stream_session(spark), feed, FEED_SCHEMAS[table], files_per_batch)


def dedup_matches_stream(spark: SparkSession, feed: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Each match of the matches feed passed on once, as first delivered."""
    stream = _stream(spark, feed, "matches", files_per_batch)
    table = FirstDeliveries(f"{work}/out", stream.schema, "match_id", "ingested_at")
    run_to_end(stream.writeStream, f"{work}/checkpoint", table.apply)
    return table.log.rows(stream.sparkSession)


def matches_per_playlist_hour(spark: SparkSession, feed: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly distinct matches per playlist, kept current over the matches feed."""
    stream = _stream(spark, feed, "matches", files_per_batch)
    plan = hourly_distinct_matches(stream)
    return run_updating(plan, ["window_start", "playlist_id"], f"{work}/out", f"{work}/checkpoint")


def player_kill_totals(spark: SparkSession, feed: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Kill totals per player over the player-row feed, re-deliveries ignored."""
    stream = _stream(spark, feed, "match_details", files_per_batch)
    plan = distinct_kill_totals(stream)
    return run_updating(plan, ["player_gamertag"], f"{work}/out", f"{work}/checkpoint")


def killing_sprees_by_map_stream(
    spark: SparkSession, feed: str, folder: str, work: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per-map Killing Spree totals over the medal-row feed and the static tables in ``folder``.

    The static player and match rows are read from the bucketed store, so
    each micro-batch shuffles only its own medal rows into the buckets and
    meets a two-column scan of each static table, never a shuffle of it.
    """
    store = match_store(spark, folder, names=("match_details", "matches"))
    session = stream_session(spark)
    for key, value in BUCKET_JOIN_SETTINGS.items():
        session.conf.set(key, value)
    stream = read_feed(session, feed, FEED_SCHEMAS["medals_matches_players"], files_per_batch)
    plan = killing_sprees_per_map(
        stream,
        store.scan("match_details", session),
        store.scan("matches", session),
        read_table(session, folder, "medals"),
        read_table(session, folder, "maps"),
    )
    return run_updating(plan, ["mapid", "map_name"], f"{work}/out", f"{work}/checkpoint")


def daily_map_counts(spark: SparkSession, feed: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily distinct matches per map, recounting only the days each feed batch touches."""
    stream = _stream(spark, feed, "matches", files_per_batch)
    return maintain_daily_map_counts(stream, f"{work}/table", f"{work}/checkpoint")
