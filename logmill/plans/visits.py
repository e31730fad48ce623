"""Visits and oversized responses in web traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logmill.functions.dates import floor_to_width
from logmill.plans.access import access_events
from logmill.session import store

SESSION_GAP_SECONDS = 30 * 60
#: Byte counts are first ranked in bins of this many bytes.
BIN_BYTES = 1 << 16


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per (``clientip``, ``agent``): a pause longer than ``gap_seconds`` starts a new one.

    Events of one visitor in the same ``gap_seconds`` slot always belong together, so they are
    combined before the shuffle.  Only these slots are put in order, which keeps a client with
    a large part of all traffic cheap.
    """
    visitor = ["clientip", "agent"]
    slots = (events.groupBy(*visitor, floor_to_width(F.col("event_time"), gap_seconds).alias("slot"))
             .agg(F.min(F.struct("event_time", "line_id", "request")).alias("first"),
                  F.max(F.struct("event_time", "line_id", "request")).alias("last"),
                  F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("bytes")))
    in_order = Window.partitionBy(*visitor).orderBy("slot")
    pause = F.unix_micros("first.event_time") - F.unix_micros(F.lag("last.event_time").over(in_order))
    starts = F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    numbered = (slots.withColumn("starts", starts)
                .withColumn("session", F.sum("starts").over(in_order)))
    return (numbered.groupBy(*visitor, "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("hits").alias("hits"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
            .select(*visitor, F.col("first.event_time").alias("session_start"),
                    F.col("last.event_time").alias("session_end"), "hits", "bytes",
                    F.col("first.request").alias("entry_request"), F.col("last.request").alias("exit_request")))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every client, with length, hits, bytes, entry and exit page."""
    return sessions(access_events(spark, data_dir))


def _reaching(counts: DataFrame, keys: list[str], value: str, rank: str) -> DataFrame:
    """Per key, the first ``value`` up to which ``rank`` events lie, and the events ``before`` it."""
    upto = F.sum("events").over(Window.partitionBy(*keys).orderBy(value))
    return (counts.withColumn("before", upto - F.col("events"))
            .where((F.col("before") < F.col(rank)) & (F.col("before") + F.col("events") >= F.col(rank))))


def byte_percentiles(counts: DataFrame) -> DataFrame:
    """(path, hits, p99_bytes): events of each path and their exact 99th percentile by nearest rank.

    Takes numbers of ``events`` by ``path`` and ``bytes``; both may repeat.  The rank is looked
    up among bins first and then among the byte counts of one bin, so no path needs all its
    values in one place.
    """
    binned = counts.select("path", "bytes", "events", F.floor(F.col("bytes") / BIN_BYTES).alias("bin"))
    bins = binned.groupBy("path", "bin").agg(F.sum("events").alias("events"))
    # 99 % of n events, rounded up.
    ranks = bins.groupBy("path").agg(F.sum("events").alias("hits"), F.expr("sum(events) - sum(events) div 100").alias("rank"))
    found = (_reaching(bins.join(ranks, "path"), ["path"], "bin", "rank")
             .select("path", "bin", "hits", (F.col("rank") - F.col("before")).alias("rank_in_bin")))
    inside = binned.join(found, ["path", "bin"]).groupBy("path", "hits", "rank_in_bin", "bytes").agg(F.sum("events").alias("events"))
    return _reaching(inside, ["path"], "bytes", "rank_in_bin").select("path", "hits", F.col("bytes").alias("p99_bytes"))


def slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that sent more bytes than 99 % of the events with the same path (without its query).

    Lines are parsed once: their events are kept in the scratch folder, as they are read for the
    percentiles and again for the result.
    """
    parsed = access_events(spark, data_dir).select("line_id", "bytes", "event_time", "clientip", "request", "response")
    events = (store(parsed, "requests").where("request IS NOT NULL AND bytes IS NOT NULL")
              .withColumn("path", F.substring_index("request", "?", 1)))
    # Of fewer than 100 events, none is above the percentile.
    limits = byte_percentiles(events.select("path", "bytes", F.lit(1).alias("events"))).where("hits >= 100")
    return (events.join(store(limits, "byte-percentiles"), "path").where("bytes > p99_bytes")
            .select("line_id", "path", "p99_bytes", "bytes", "event_time", "clientip", "request", "response"))
