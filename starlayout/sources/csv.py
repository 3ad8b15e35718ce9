"""Delimited text with a header, as raw feeds are often delivered.

Type inference samples the values, so it can change them (``007`` reads as
the integer 7); pass an explicit schema wherever the types are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Timestamp text layout used for reading and writing feed files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    timestamp_format: str = TIMESTAMP_FORMAT,
    time_zone: str = "UTC",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header line; infer types unless a schema is given.

    Empty fields read as NULL. Leading and trailing blanks inside fields are
    kept. Timestamp text is read in ``time_zone``. Quoted values may
    hold line breaks; without ``multi_line`` they may not, but huge files are split.
    """
    reader = (
        spark.read.option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", time_zone)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(
    df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT, time_zone: str = "UTC"
) -> None:
    """Write CSV with a header line, replacing ``path``.

    NULL and empty strings are both written as empty fields, so both read
    back as NULL. Timestamps are written as text in ``time_zone``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", time_zone)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
