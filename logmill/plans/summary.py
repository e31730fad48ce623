"""A small daily summary of web traffic that grows with new log files only.

Every refresh adds one batch of sums and visitor sketches per day, country, device, operating
system and response.  Sums and sketches of several batches add up to those of all their lines, so
earlier lines are never read again, and late lines simply count for their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logmill.plans.ingest import route_access
from logmill.sources.commits import commit_step, live_batches, read_live, read_table_at

KEYS = ("day", "country_name", "device", "os", "response")
SUMMARY = ("day DATE, country_name STRING, device STRING, os STRING, response INT, "
           "hits BIGINT, bytes BIGINT, visitors BINARY")
FILES = "file_path STRING"
#: The logarithm of a sketch's size; 12 gives estimates within about 2 % of the true number.
SKETCH_BITS = 12
#: Batches from which on a refresh merges all into one.
MOST_BATCHES = 32


def _merged(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"),
                                    F.hll_union_agg("visitors").alias("visitors"))


def refresh_access_summary(lines: DataFrame, ranges: DataFrame, rules: DataFrame, store: str) -> None:
    """Add the access lines of files that the summary in ``store`` doesn't have yet.

    A file must be there with all its lines.  Files that were added before are skipped, so a
    batch that is run again, after success or failure, changes nothing.
    """
    spark = lines.sparkSession
    new = lines.join(read_live(spark, store, "files", FILES), "file_path", "left_anti")
    files = new.select("file_path").distinct()
    if files.isEmpty():
        return
    events = route_access(new, ranges, rules).where("route = 'events'").withColumnRenamed("event_date", "day")
    sums = events.groupBy(*KEYS).agg(F.count("*").alias("hits"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
                                     F.hll_sketch_agg("clientip", SKETCH_BITS).alias("visitors"))
    commit_step(spark, store, {"summary": sums, "files": files})
    batches = live_batches(spark, store, "summary")
    if len(batches) > MOST_BATCHES:
        commit_step(spark, store, {"summary": _merged(read_table_at(spark, store, batches, SUMMARY), KEYS)}, batches)


def access_summary(spark: SparkSession, store: str, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Hits, bytes and the estimated number of distinct client addresses for any of the ``KEYS``."""
    merged = _merged(read_live(spark, store, "summary", SUMMARY), keys)
    return merged.withColumn("visitors", F.hll_sketch_estimate("visitors"))
