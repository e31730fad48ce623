"""Web-traffic reports and the nine dashboard panels over access events.

Access events are the parsed access lines (empty ``tags``) with place and
device attached.  Repeated lines are real hits and always count.  Each
report builds only the lookups it needs; the lookups never change the
number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logmill.functions.dates import utc_date
from logmill.operators.access import parsed_only, structure_access_log
from logmill.operators.aggregate import (
    auto_histogram, auto_histogram_of_sums, daily_histogram, dense_histogram, geohash_grid, metric_cardinality,
    metric_count, metric_sum, nested_terms, terms_over_time, top_terms)
from logmill.operators.enrich import enrich_geo, enrich_user_agent
from logmill.operators.filters import FieldFilter, apply_filters, as_utc, time_range as restrict_time
from logmill.session import scratch_root
from logmill.sources.tables import read_table

UTC = dt.timezone.utc
# Default period of the time-range report: one week of March 2024, both ends included.
DEFAULT_FROM = dt.datetime(2024, 3, 10, 0, 0, 0, tzinfo=UTC)
DEFAULT_TO = dt.datetime(2024, 3, 16, 23, 59, 59, 999999, tzinfo=UTC)


def access_events(spark: SparkSession, data_dir: str, geo: bool = False,
                  agent: bool = False) -> DataFrame:
    """Parsed access events, optionally with place (``geo``) and device/OS (``agent``)."""
    events = parsed_only(structure_access_log(read_table(spark, data_dir, "access_lines")))
    if geo:
        events = enrich_geo(events, read_table(spark, data_dir, "geo_ranges"))
    if agent:
        events = enrich_user_agent(events, read_table(spark, data_dir, "agent_rules"))
    return events


# ---------------------------------------------------------------- panels

def total_visitors_panel(events: DataFrame) -> DataFrame:
    """Count of hits (every hit, despite the panel's name)."""
    return events.agg(metric_count().cast("long").alias("hits"))


def unique_visitors_panel(events: DataFrame) -> DataFrame:
    """Distinct located addresses (non-null ``geo_ip``), exact."""
    return events.agg(metric_cardinality("geo_ip").cast("long").alias("visitors"))


def hits_by_city_panel(events: DataFrame) -> DataFrame:
    return top_terms(events, "city_name", {"hits": metric_count().cast("long")}, "hits", 10,
                     key_alias="city")


def unique_visits_by_city_panel(events: DataFrame) -> DataFrame:
    return top_terms(events, "city_name", {"visitors": metric_cardinality("clientip").cast("long")},
                     "visitors", 10, key_alias="city")


def bytes_over_time_panel(events: DataFrame, bounds: tuple | None = None) -> DataFrame:
    return (auto_histogram(events, "event_time", {"bytes": metric_sum("bytes").cast("long")},
                           bounds=bounds)
            .select("bucket", "width_seconds", "bytes"))


def non_200_over_time_panel(events: DataFrame) -> DataFrame:
    kept = apply_filters(events, [FieldFilter("response", 200, negate=True)])
    return (terms_over_time(kept, utc_date(F.col("event_time")), "response", 5)
            .select("bucket", "response", F.col("hits").cast("long")))


def traffic_by_country_device_panel(events: DataFrame) -> DataFrame:
    kept = apply_filters(events, [FieldFilter("device", "Other", negate=True),
                                  FieldFilter("device", "Spider", negate=True)])
    return nested_terms(kept, "country_name", "device", 5, 5, parent_alias="country",
                        parent_metric="country_hits")


def traffic_by_country_os_panel(events: DataFrame) -> DataFrame:
    kept = apply_filters(events, [FieldFilter("os", "Other", negate=True)])
    return nested_terms(kept, "country_name", "os", 5, 5, parent_alias="country",
                        parent_metric="country_hits")


def traffic_by_location_panel(events: DataFrame, precision: int = 2) -> DataFrame:
    return geohash_grid(events, precision)


# ---------------------------------------------------------------- jobs (spark, data_dir)

def total_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: total number of access hits."""
    return total_visitors_panel(access_events(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: number of distinct located client addresses."""
    return unique_visitors_panel(access_events(spark, data_dir, geo=True))


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct located addresses (HyperLogLog++, about 1% error)."""
    events = access_events(spark, data_dir, geo=True)
    return events.agg(metric_cardinality("geo_ip", approximate=True, rsd=0.01)
                      .cast("double").alias("visitors_estimate"))


def hits_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: the ten cities with the most hits."""
    return hits_by_city_panel(access_events(spark, data_dir, geo=True))


def unique_visits_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: the ten cities with the most distinct client addresses."""
    return unique_visits_by_city_panel(access_events(spark, data_dir, geo=True))


def bytes_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: bytes per automatically sized time bucket.

    The raw lines are parsed once: bytes are summed per second, and the
    width and the buckets come from that small table.
    """
    scratch_root(spark)
    return auto_histogram_of_sums(access_events(spark, data_dir), "event_time", "bytes", "bytes")


def non_200_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: per day, the five most frequent response codes other than 200."""
    return non_200_over_time_panel(access_events(spark, data_dir))


def traffic_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: top 5 countries and their top 5 devices (no Other, no Spider)."""
    return traffic_by_country_device_panel(access_events(spark, data_dir, geo=True, agent=True))


def traffic_by_country_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: top 5 countries and their top 5 operating systems (no Other)."""
    return traffic_by_country_os_panel(access_events(spark, data_dir, geo=True, agent=True))


def traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panel: hits per geohash cell of precision 2."""
    return traffic_by_location_panel(access_events(spark, data_dir, geo=True), 2)


def traffic_by_geohash5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoomed map: hits per geohash cell of precision 5."""
    return traffic_by_location_panel(access_events(spark, data_dir, geo=True), 5)


def time_range(spark: SparkSession, data_dir: str, start: dt.datetime = DEFAULT_FROM,
               end: dt.datetime = DEFAULT_TO) -> DataFrame:
    """Access events inside ``[start, end]``, both ends included."""
    events = access_events(spark, data_dir)
    return restrict_time(events, "event_time", start, end).select("line_id", "event_time", "response")


def hits_per_2h_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per two-hour bucket, empty buckets filled with zeros."""
    events = access_events(spark, data_dir)
    return dense_histogram(
        spark, events, "event_time", 7200,
        {"hits": metric_count().cast("long"), "bytes": metric_sum("bytes").cast("long")},
        {"hits": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")})


def unique_visitors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and exact distinct client addresses per UTC day."""
    return daily_histogram(access_events(spark, data_dir), "event_time", {
        "hits": metric_count().cast("long"),
        "visitors": metric_cardinality("clientip").cast("long")})


def top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested paths with hits and bytes."""
    return top_terms(access_events(spark, data_dir), "request", {
        "hits": metric_count().cast("long"), "bytes": metric_sum("bytes").cast("long")},
        "hits", 20)


def error_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per response class 4xx and 5xx, the ten paths with the most error responses."""
    events = access_events(spark, data_dir).filter(F.col("response").between(400, 599))
    status_class = F.when(F.col("response") < 500, F.lit("4xx")).otherwise(F.lit("5xx"))
    return (terms_over_time(events, status_class, "request", 10, bucket_alias="status_class")
            .select("status_class", "request", F.col("hits").cast("long")))


def bytes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per country; events without a place form one row with a null country."""
    events = access_events(spark, data_dir, geo=True)
    return (events.groupBy(F.col("country_name").alias("country"))
            .agg(metric_count().cast("long").alias("hits"),
                 metric_sum("bytes").cast("long").alias("bytes")))


def crawler_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: all hits, crawler (device Spider) hits and their share."""
    events = access_events(spark, data_dir, agent=True)
    daily = daily_histogram(events, "event_time", {
        "hits": metric_count().cast("long"),
        "spider_hits": F.count(F.when(F.col("device") == "Spider", F.lit(1))).cast("long")})
    return daily.withColumn("spider_share", F.col("spider_hits") / F.col("hits"))


def _mode_of(pairs, field: str):
    """Most frequent non-null ``field`` in an array of ``struct(field..., _n)`` counts; ties by value ascending."""
    values = F.array_distinct(F.filter(F.transform(pairs, lambda x: x[field]), lambda v: v.isNotNull()))
    scored = F.transform(values, lambda v: F.struct(
        (-F.aggregate(F.filter(pairs, lambda y: y[field] == v), F.lit(0).cast("long"),
                      lambda acc, y: acc + y["_n"])).alias("neg_n"),
        v.alias("value")))
    return F.array_min(scored)["value"]


def top_clients(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The ten addresses with the most hits, with their usual country and device.

    Events are counted per (address, country, device) — a partial aggregate,
    so a crawler with a large share of all hits is combined map-side.  A
    second aggregate per address keeps its hits and its few (country,
    device) counts; the most frequent country and device (ties by value
    ascending, null when all are null) are picked from those counts with
    array functions.  The data is scanned once.
    """
    events = access_events(spark, data_dir, geo=True, agent=True)
    counts = (events.filter(F.col("clientip").isNotNull())
              .groupBy("clientip", "country_name", "device").agg(metric_count().alias("_n")))
    per_client = counts.groupBy("clientip").agg(
        F.sum("_n").cast("long").alias("hits"),
        F.collect_list(F.struct("country_name", "device", "_n")).alias("_pairs"))
    top = (per_client.orderBy(F.desc("hits"), F.asc("clientip")).limit(size)
           .withColumn("rank", F.row_number().over(
               Window.orderBy(F.desc("hits"), F.asc("clientip"))).cast("int")))
    return top.select("clientip", "hits", _mode_of(F.col("_pairs"), "country_name").alias("country_name"),
                      _mode_of(F.col("_pairs"), "device").alias("device"), "rank")


DASHBOARD_SCHEMA = ("panel string, bucket timestamp, key string, sub_key string, "
                    "value bigint, group_value bigint, rank int")


def dashboard_panels(events: DataFrame, start: dt.datetime | None = None,
                     end: dt.datetime | None = None) -> DataFrame:
    """All nine panels over one event table, in one long table.

    Columns: ``panel``, ``bucket`` (time panels), ``key`` and ``sub_key``
    (bucket keys as text), ``value`` (the panel metric), ``group_value``
    (the parent total of nested panels) and ``rank``.  With ``start`` and
    ``end`` every panel is restricted to that period, and the automatic
    histogram takes its width from it.
    """
    bounds = None
    if start is not None and end is not None:
        events = restrict_time(events, "event_time", start, end)
        bounds = (as_utc(start), as_utc(end))
    null_ts = F.lit(None).cast("timestamp")
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    null_i = F.lit(None).cast("int")

    def shape(df, panel, bucket=null_ts, key=null_s, sub_key=null_s, value=null_l,
              group_value=null_l, rank=null_i):
        return df.select(F.lit(panel).alias("panel"), bucket.cast("timestamp").alias("bucket"),
                         key.cast("string").alias("key"), sub_key.cast("string").alias("sub_key"),
                         value.cast("long").alias("value"),
                         group_value.cast("long").alias("group_value"), rank.cast("int").alias("rank"))

    parts = [
        shape(total_visitors_panel(events), "total_visitors", value=F.col("hits")),
        shape(unique_visitors_panel(events), "unique_visitors", value=F.col("visitors")),
        shape(hits_by_city_panel(events), "hits_by_city", key=F.col("city"),
              value=F.col("hits"), rank=F.col("rank")),
        shape(unique_visits_by_city_panel(events), "unique_visits_by_city", key=F.col("city"),
              value=F.col("visitors"), rank=F.col("rank")),
        shape(bytes_over_time_panel(events, bounds), "bytes_over_time", bucket=F.col("bucket"),
              value=F.col("bytes"), group_value=F.col("width_seconds")),
        # The day becomes its UTC midnight, whatever the session time zone.
        shape(non_200_over_time_panel(events), "non_200_over_time",
              bucket=F.timestamp_seconds(F.unix_date(F.col("bucket")).cast("long") * 86400),
              key=F.col("response"), value=F.col("hits")),
        shape(traffic_by_country_device_panel(events), "traffic_by_country_device",
              key=F.col("country"), sub_key=F.col("device"), value=F.col("hits"),
              group_value=F.col("country_hits")),
        shape(traffic_by_country_os_panel(events), "traffic_by_country_os",
              key=F.col("country"), sub_key=F.col("os"), value=F.col("hits"),
              group_value=F.col("country_hits")),
        shape(traffic_by_location_panel(events, 2), "traffic_by_location",
              key=F.col("geohash"), value=F.col("hits")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def access_dashboard(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                     end: dt.datetime | None = None) -> DataFrame:
    """Refresh all nine web-traffic panels, optionally within one shared time range.

    The enriched events are parsed once and checkpointed to the shared
    checkpoint folder, so the nine panel aggregates read a stored table
    instead of re-parsing the raw lines nine times.
    """
    scratch_root(spark)
    events = access_events(spark, data_dir, geo=True, agent=True).select(
        "line_id", "clientip", "event_time", "response", "bytes", "geo_ip",
        "country_name", "city_name", "lat", "lon", "device", "os").checkpoint(eager=True)
    return dashboard_panels(events, start, end)


def structure_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line parsed; lines that do not parse are kept and tagged."""
    return structure_access_log(read_table(spark, data_dir, "access_lines")).select(
        "line_id", "message", "clientip", "ident", "auth", "event_time", "verb", "request",
        "httpversion", "response", "bytes", "referrer", "agent", "tags")


def enrich_geo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every parsed access event; a miss leaves the place null."""
    return access_events(spark, data_dir, geo=True).select(
        "line_id", "clientip", "geo_ip", "country_name", "city_name", "lat", "lon")


def enrich_user_agent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and operating system of every parsed access event."""
    return access_events(spark, data_dir, agent=True).select("line_id", "agent", "device", "os")


def access_dashboard_from_index(spark: SparkSession, index_dir: str,
                                start: dt.datetime | None = None,
                                end: dt.datetime | None = None) -> DataFrame:
    """The nine panels over an access index written by ``ingest_access_logs``.

    Only the ``route=events`` partition is read, and with a time range the
    same bound on ``event_date`` prunes every day folder outside it, so a
    dashboard over one week reads one week of files.
    """
    events = spark.read.parquet(index_dir).filter(F.col("route") == "events")
    if start is not None and end is not None:
        events = restrict_time(events, "event_time", start, end, date_col="event_date")
    return dashboard_panels(events, start, end)
