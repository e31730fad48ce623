"""Table sinks: append events to partitioned Parquet indexes, route records
to index families, and archive events as compressed JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from logmill.functions.dates import utc_date


def daily_index_name(prefix: str, ts: Column) -> Column:
    """``<prefix>yyyy.MM.dd`` from the UTC date of ``ts`` (null when ``ts`` is null)."""
    return F.concat(F.lit(prefix), F.date_format(utc_date(ts), "yyyy.MM.dd"))


def route_by_tag(tags: Column, tag: str, failed: str, parsed: str) -> Column:
    """``failed`` for records carrying ``tag``, ``parsed`` for every other record."""
    return F.when(F.array_contains(tags, tag), F.lit(failed)).otherwise(F.lit(parsed))


def write_index(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("event_date",),
                mode: str = "append", max_records_per_file: int | None = None,
                rebalance: bool = True) -> None:
    """Append (by default) ``df`` to the Parquet table at ``path``, one folder per partition value.

    Appending never touches earlier files; writing the same rows twice
    stores them twice.  With ``rebalance`` the rows are first grouped by the
    partition columns with adaptive rebalancing: each task then writes few,
    well-sized files (instead of every task writing a small file into every
    day it saw), and a day holding a large share of the rows is split over
    several tasks.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_index(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a table written by ``write_index``; with ``schema`` the partition columns keep their types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_archive(df: DataFrame, path: str, day_col: str = "archive_day",
                  max_records_per_file: int = 100_000) -> None:
    """Gzip-compressed JSON lines, one folder per ``day_col`` value, at most
    ``max_records_per_file`` records per file.  Times are written in UTC."""
    (df.hint("rebalance", day_col).write.mode("append")
     .option("compression", "gzip")
     .option("maxRecordsPerFile", max_records_per_file)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timeZone", "UTC")
     .partitionBy(day_col)
     .json(path))


def read_archive(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an archive written by ``write_archive`` with its declared schema."""
    return (spark.read.schema(schema)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("timeZone", "UTC")
            .json(path))
