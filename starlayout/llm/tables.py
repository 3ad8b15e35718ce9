"""Helpers for jobs over document tables: row keys, stored steps, even batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayout.session import new_run_folder, scoped_settings

#: Text handed to one round of NumPy or tokenizer work, and the most rows of it.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096
#: Size of the batches that pass between Spark and Python while a step is stored.
BATCH_BYTES = str(8 << 20)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a reread, not a rerun of what came before.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    with scoped_settings(df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """Add a unique long key that orders rows as their ids do; return its name too.

    The id itself serves where it is unique and never null. Otherwise rows are
    numbered in the order of id (null last) and text, so repeated rows count as
    separate documents next to each other; the numbering is stored, since a
    rerun could number differently.
    """
    key = unused(docs, "row_key")
    clashes = docs.groupBy(id_column).count().where(F.col(id_column).isNull() | (F.col("count") > 1))
    if clashes.isEmpty():
        return docs.withColumn(key, F.col(id_column).cast("long")), key
    order = [F.col(id_column).asc_nulls_last(), F.xxhash64(text)]
    numbered = (
        docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(key, F.monotonically_increasing_id())
    )
    return stored(numbered, "numbered"), key


def named(df: DataFrame, rows: DataFrame, key: str, columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """Put the rows' own ids in place of their keys in ``columns``."""
    ids = rows.select(F.col(key).alias("_key"), F.col(id_column).alias("_id"))
    for column in columns:
        known = df.withColumnRenamed(column, "_key").join(ids, "_key", "left")
        df = known.drop("_key").withColumnRenamed("_id", column)
    return df


def slices(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about as much text; 1 to ``SLICE_ROWS`` rows each."""
    for batch in batches:
        ends = np.cumsum(text_sizes(batch.column(column)))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends[: at + SLICE_ROWS], before + most_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop
    # An idle worker process would keep this memory.
    pa.default_memory_pool().release_unused()


def text_sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each text; null counts as none."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
