"""What the logs say while web requests fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logmill.operators.access import parsed_only, structure_access_log
from logmill.plans.overview import pattern_events
from logmill.session import scratch_root
from logmill.sources.tables import read_table

#: A minute is bad from this many failed requests and this share of them on.
LEAST_ERRORS, LEAST_ERROR_SHARE = 2, 0.1


def bad_minutes(events: DataFrame) -> DataFrame:
    """UTC minutes of ``event_time`` in which many access events have a response from 500 to 599."""
    return (events.groupBy(F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("response").between(500, 599)).alias("errors"))
            .where((F.col("errors") >= LEAST_ERRORS) & (F.col("errors") >= LEAST_ERROR_SHARE * F.col("hits")))
            .select("minute"))


def suspects(logs: DataFrame, minutes: DataFrame) -> DataFrame:
    """Patterns of ``logs`` (``source``, ``pattern``, ``event_time``) that occur in the given ``minutes``.

    ``lift`` tells how much more often a pattern occurs in them than log events do overall.
    Events without a time are left out.
    """
    scratch_root(logs.sparkSession)
    per_minute = (logs.where("event_time IS NOT NULL")
                  .groupBy("source", "pattern", F.date_trunc("minute", "event_time").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("events")))
    bad = F.when(F.col("bad"), F.col("events")).otherwise(0)
    patterns = (per_minute.join(minutes.withColumn("bad", F.lit(True)), "minute", "left")
                .groupBy("source", "pattern").agg(F.sum("events").alias("events"), F.sum(bad).alias("bad_events"))
                .checkpoint(eager=True))
    total = patterns.agg(F.sum("events").alias("events"), F.sum("bad_events").alias("bad_events")).first()
    overall = (total.bad_events or 0) / (total.events or 1)
    return patterns.where("bad_events > 0").withColumn("lift", F.col("bad_events") / F.col("events") / F.lit(overall))


def outage_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message patterns of all system logs that pile up in minutes with many failed web requests."""
    access = parsed_only(structure_access_log(read_table(spark, data_dir, "access_lines")))
    return suspects(pattern_events(spark, data_dir), bad_minutes(access))
