"""Fact tables stored in the session catalog, hash-bucketed on ``match_id``.

Two tables bucketed into the same number of buckets on the same key join
with a sort-merge join and no exchange: each task reads bucket ``i`` of both
sides. The bucket metadata lives in the catalog, so the tables must be read
with ``spark.table`` rather than by path.

The bucket count caps the parallelism of such a join (one task per bucket)
and fixes the file count per load, so it is a parameter: a few thousand
buckets suit a cluster reading terabytes, 16 suits a laptop.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayout.session import new_run_folder, scoped_settings
from starlayout.sources.match_tables import (
    BUCKET_KEY,
    FACT_TABLES,
    STORED_FACT_SCHEMAS,
    read_match_tables,
)


#: A task's rows belong to one bucket or to few, so it keeps their files open instead of
#: sorting its rows by bucket first, which would spill large buckets to disk.
UNSORTED_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.optimizer.plannedWrite.enabled": "false",
}

#: Versions that this application loaded, oldest first, by application and table.
_LOADED: dict[tuple[str, str], list[str]] = {}


class BucketedStore:
    """A catalog database whose tables are hash-bucketed on one key."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        buckets: int = 16,
        key: str = BUCKET_KEY,
    ) -> None:
        if buckets < 1:
            raise ValueError("buckets must be positive")
        self.spark = spark
        self.database = database
        self.location = location
        self.buckets = buckets
        self.key = key

    def ensure_namespace(self) -> None:
        """Create the database at its location if it does not exist yet."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'"
        )

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def replace(
        self, name: str, df: DataFrame, schema_ddl: str, bucketed_input: bool = False, keep: int = 1
    ) -> None:
        """Load ``df`` into a new version of the table, then let the table's name mean that.

        A rerun leaves exactly the latest load, never two copies. If the load
        fails, the old version stays current; readers never find the name
        missing. ``keep`` earlier versions stay, so results that still read
        them can be finished; older ones are dropped with their files. Only
        versions that this application loaded are ever dropped.
        """
        self.ensure_namespace()
        version = f"{name}_{uuid.uuid4().hex[:12]}"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(version)} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"
        )
        try:
            self._insert(version, df, bucketed_input)
        except Exception:
            self.spark.sql(f"DROP TABLE {self.qualified(version)}")
            raise
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ('version' = '{version}') "
            f"AS SELECT * FROM {self.qualified(version)}"
        )
        loaded = _LOADED.setdefault((self.spark.sparkContext.applicationId, self.qualified(name)), [])
        loaded.append(version)
        while len(loaded) > keep + 1:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(loaded.pop(0))}")

    def version(self, name: str) -> str:
        """The stored table that holds the current rows of ``name``."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").where("key = 'version'")
        return found.first()["value"]

    def folder(self, name: str) -> str:
        """Where the current rows of ``name`` are stored."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(self.version(name))}")
        return rows.where("col_name = 'Location'").first()["data_type"]

    def append(self, name: str, df: DataFrame, bucketed_input: bool = False) -> None:
        """Append rows to a stored table, matching columns by name.

        A missing column fails; extra columns are ignored; values are cast to
        the declared types with ANSI rules, so a string is never silently
        turned into an integer. Rows are hash-partitioned on the bucket key
        after the cast, so each task writes exactly one bucket file; pass
        ``bucketed_input`` when ``df`` already comes partitioned like the
        buckets (derived from a scan of this store), to skip that shuffle.
        """
        self._insert(self.version(name), df, bucketed_input)

    def _insert(self, version: str, df: DataFrame, bucketed_input: bool) -> None:
        table = self.qualified(version)
        target = self.spark.table(table).schema
        missing = [field.name for field in target if field.name not in df.columns]
        if missing:
            raise ValueError(f"input for {table} lacks column(s): {', '.join(missing)}")
        typed = df.select(*[field.name for field in target]).to(target)
        if not bucketed_input:
            typed = typed.repartition(self.buckets, self.key)
        with scoped_settings(df.sparkSession, UNSORTED_WRITE):
            typed.write.insertInto(table)

    def scan(self, name: str, session: SparkSession | None = None) -> DataFrame:
        """Read a stored table through the catalog so its bucketing is visible."""
        return (session or self.spark).table(self.qualified(name))

    def bucket_count(self, name: str) -> int:
        """The number of buckets the catalog records for a stored table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(self.version(name))}")
        found = rows.where(F.col("col_name") == "Num Buckets").select("data_type").first()
        if found is None:
            raise ValueError(f"{self.qualified(name)} is not bucketed")
        return int(found[0])


def load_match_facts(store: BucketedStore, tables, names: Iterable[str] = FACT_TABLES) -> None:
    """Store the fact tables in ``names`` with their declared columns and types."""
    for name in names:
        store.replace(name, tables.facts()[name], STORED_FACT_SCHEMAS[name])


#: Source bytes that one bucket holds at most, when the count follows from the data. A join sorts
#: a bucket in one task's memory, where rows take many times the room of the source files.
BUCKET_BYTES = 16 << 20


def buckets_for(source_bytes: int, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for source files of this size: at least 16, each of at most ``bucket_bytes``."""
    return max(16, -(-source_bytes // bucket_bytes))


_STORES: dict[tuple[str, str, int, int], BucketedStore] = {}
_STORES_LOCK = threading.Lock()


def match_store(
    spark: SparkSession,
    folder: str,
    buckets: int | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    names: Iterable[str] = FACT_TABLES,
) -> BucketedStore:
    """The bucketed store of the facts under ``folder``, built once per application
    and again when the source files change. It holds at least the tables in ``names``.

    Unless given, the number of buckets grows with the source files, from 16 on.

    Ingest is a one-off cost; every later query of the same application reads
    the stored tables and joins them without a shuffle.
    """
    app = spark.sparkContext.applicationId
    files = spark.read.format("binaryFile").load([f"{folder.rstrip('/')}/{name}.parquet" for name in STORED_FACT_SCHEMAS])
    version, size = files.agg(
        F.sum(F.xxhash64("path", "modificationTime", "length") % (1 << 32)), F.sum("length")
    ).first()
    buckets = buckets or buckets_for(size or 0, bucket_bytes)
    cache_key = (app, folder.rstrip("/"), buckets, version)
    with _STORES_LOCK:
        store = _STORES.get(cache_key)
        if store is None:
            digest = hashlib.sha1(repr(cache_key).encode()).hexdigest()[:12]
            store = BucketedStore(
                spark,
                database=f"starlayout_{digest}",
                location=new_run_folder(spark, "store"),
                buckets=buckets,
            )
        missing = [name for name in names if not spark.catalog.tableExists(store.qualified(name))]
        load_match_facts(store, read_match_tables(spark, folder), missing)
        _STORES[cache_key] = store
        return store
