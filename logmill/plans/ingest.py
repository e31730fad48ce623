"""Whole ingest jobs: parse, enrich, route and write each log family to its
indexes, then read the written tables back.

Every job writes in append mode below a new folder under the shared
checkpoint folder (see ``logmill.session.new_output_dir``) unless an
output folder is given, and never overwrites earlier data.  Parsed records
and failures are written by one pass over the input, as partitions of one
write, so the raw lines are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logmill.functions.dates import parse_date, utc_date
from logmill.operators.access import PARSE_FAILURE, structure_access_log
from logmill.operators.applog import structure_app_log
from logmill.operators.documents import field_value, spelled_schema
from logmill.operators.enrich import enrich_geo, enrich_user_agent
from logmill.operators.fields import remove_fields, set_template, set_value
from logmill.operators.multiline import assemble_multiline
from logmill.operators.serverlog import JSON_ERROR, is_json_object, normalize_server_log, server_documents
from logmill.operators.steps import Step, run_steps
from logmill.plans.syslog import syslog_records
from logmill.session import new_output_dir
from logmill.sources.datasets import read_datasets
from logmill.sources.sinks import (daily_index_name, read_archive, read_index, route_by_tag,
                                   write_archive, write_index)
from logmill.sources.tables import read_table
from logmill.sources.text import file_name_fields, non_blank_lines

SYSLOG_INDEX = "logstash-syslog-"
FAILURE_INDEX = "logstash-parse-failures-"
SERVER_INDEX = "logs-elasticsearch.server-"


# ---------------------------------------------------------------- transforms shared with streams

def route_access(lines: DataFrame, ranges: DataFrame, rules: DataFrame) -> DataFrame:
    """Parsed and enriched access records with ``route`` ('events'/'failures') and ``event_date``."""
    parsed = structure_access_log(lines)
    enriched = enrich_user_agent(enrich_geo(parsed, ranges), rules)
    failed = F.array_contains(F.col("tags"), PARSE_FAILURE)
    # Lines that did not parse carry no event fields, so no device or OS either.
    return enriched.withColumns({
        "device": F.when(~failed, F.col("device")),
        "os": F.when(~failed, F.col("os")),
        "route": F.when(failed, F.lit("failures")).otherwise(F.lit("events")),
        "event_date": utc_date(F.col("event_time")),
    })


def route_syslog(records: DataFrame) -> DataFrame:
    """Syslog records with ``route`` and the daily ``index_name`` each goes to.

    Parsed records go to ``logstash-syslog-yyyy.MM.dd`` by event time,
    failures to ``logstash-parse-failures-yyyy.MM.dd`` by the time the line
    was shipped.
    """
    failed = F.array_contains(F.col("tags"), PARSE_FAILURE)
    return (records
            .withColumn("route", F.when(failed, F.lit("parse_failures")).otherwise(F.lit("syslog")))
            .withColumn("index_name", F.when(failed, daily_index_name(FAILURE_INDEX, F.col("shipped_at")))
                        .otherwise(daily_index_name(SYSLOG_INDEX, F.col("event_time")))))


def route_app(events: DataFrame) -> DataFrame:
    """Parsed application events with ``route`` ('events'/'failures') and ``event_date``."""
    return (events
            .withColumn("route", route_by_tag(F.col("tags"), PARSE_FAILURE, "failures", "events"))
            .withColumn("event_date", utc_date(F.col("event_time"))))


def normalize_server_dataset(lines: DataFrame) -> DataFrame:
    """Server-dataset lines normalised, with the index they go to and ``event_date``.

    The referenced index found in the event becomes ``index_name_ref``;
    ``index_name`` is the target index ``logs-elasticsearch.server-<namespace>``.
    """
    collected = read_datasets(lines).filter(F.col("dataset") == "elasticsearch.server")
    events = normalize_server_log(collected).withColumnRenamed("index_name", "index_name_ref")
    return (events
            .withColumn("index_name", F.concat(F.lit(SERVER_INDEX), F.col("namespace")))
            .withColumn("event_date", utc_date(F.col("event_time"))))


ACCESS_OUTPUT = ("line_id", "route", "event_date", "clientip", "event_time", "response", "bytes",
                 "country_name", "city_name", "device", "os")
ACCESS_STORED = ("line_id", "file_path", "line_no", "shipped_at", "message", "clientip", "ident",
                 "auth", "event_time", "verb", "request", "httpversion", "response", "bytes",
                 "referrer", "agent", "tags", "geo_ip", "country_name", "city_name", "lat", "lon",
                 "device", "os", "route", "event_date")


# ---------------------------------------------------------------- jobs

def ingest_access_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, enrich and route every access line; read both tables back.

    Written below ``out_dir``: ``route=events`` partitioned by
    ``event_date`` and ``route=failures`` (raw message and tags), in one
    append.
    """
    out_dir = out_dir or new_output_dir(spark, "access")
    routed = route_access(read_table(spark, data_dir, "access_lines"),
                          read_table(spark, data_dir, "geo_ranges"),
                          read_table(spark, data_dir, "agent_rules")).select(*ACCESS_STORED)
    write_index(routed, out_dir, ("route", "event_date"))
    return read_index(spark, out_dir, routed.schema).select(*ACCESS_OUTPUT)


def ingest_syslog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every syslog line and append it to its daily syslog or parse-failure index."""
    out_dir = out_dir or new_output_dir(spark, "syslog")
    routed = route_syslog(syslog_records(spark, data_dir)).select(
        "line_id", "file_path", "line_no", "shipped_at", "event_time", "logsource", "program",
        "pid", "message", "tags", "index_name")
    write_index(routed, out_dir, ("index_name",))
    return read_index(spark, out_dir, routed.schema).select(
        "line_id", "index_name", "event_time", "logsource", "program", "pid", "message", "tags")


APP_STORED = ("event_id", "file_path", "first_line_no", "n_lines", "shipped_at", "event_time",
              "level", "logger", "node", "message", "tags", "route", "event_date")


def ingest_app_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold, parse and write application events by day; headless fragments go to failures."""
    out_dir = out_dir or new_output_dir(spark, "app")
    events = route_app(structure_app_log(assemble_multiline(read_table(spark, data_dir, "app_lines"))))
    events = events.select(*APP_STORED)
    write_index(events, out_dir, ("route", "event_date"))
    return read_index(spark, out_dir, events.schema).select(
        "event_id", "route", "file_path", "event_date", "event_time", "level", "logger", "node",
        "n_lines", "message")


SERVER_STORED = ("line_id", "file_path", "line_no", "namespace", "shipped_at", "event_time",
                 "message", "dataset", "service_type", "log_level", "error_message", "stack_trace",
                 "cluster_name", "cluster_uuid", "node_name", "node_id", "component", "index_name_ref",
                 "index_id", "gc_overhead_seq", "gc_collection_time", "gc_collection_unit",
                 "gc_observation_time", "gc_observation_unit", "gc_young_one", "gc_young_two",
                 "index_name", "event_date")


def prepare_server_events(lines: DataFrame) -> DataFrame:
    """Server events in the stored layout of the dataset index."""
    return normalize_server_dataset(lines).select(*SERVER_STORED)


def ingest_server_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collect the server dataset, normalise it and append it to ``logs-elasticsearch.server-<namespace>``."""
    out_dir = out_dir or new_output_dir(spark, "server")
    events = prepare_server_events(read_table(spark, data_dir, "server_json_lines"))
    write_index(events, out_dir, ("index_name", "event_date"))
    return read_index(spark, out_dir, events.schema).select(
        "line_id", "index_name", "event_date", "event_time", "message", "log_level", "component",
        "cluster_name", "node_name", "index_name_ref", "error_message")


def index_server_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store whole server documents, undeclared fields included; one row for each value read back.

    The index keeps one row per event with its ``document``, partitioned by event date, so new
    fields never change its schema.
    """
    out_dir = out_dir or new_output_dir(spark, "documents")
    events = server_documents(read_table(spark, data_dir, "server_json_lines"))
    events = events.withColumn("event_date", utc_date(F.col("event_time")))
    write_index(events, out_dir, ("event_date",))
    fields = read_index(spark, out_dir, events.schema).select("line_id", F.explode("document").alias("field", "texts"))
    return fields.select("line_id", "field", F.explode("texts").alias("value"))


UI_DATASET = "kibana.log"
UI_TIMES = ["ISO8601", "dd/MM/yyyy HH:mm:ss"]
# Columns of UI-server events and the JSON fields that they come from.
UI_FIELDS = {"log_level": "log.level", "logger": "log.logger", "pid": "process.pid", "message": "message",
             "error_message": "error.message", "old_time": "@timestamp"}


def _decode_ui_line(lines: DataFrame) -> DataFrame:
    decoded = F.from_json("message", spelled_schema(list(UI_FIELDS.values())))
    return lines.withColumns({name: field_value(decoded, field) for name, field in UI_FIELDS.items()})


def ui_server_steps() -> list[Step]:
    """From a raw line to an event: text that is no object keeps its words, and a time in no known format its text."""
    time = parse_date(F.col("old_time"), UI_TIMES)
    return [
        Step(_decode_ui_line, fails=~is_json_object(F.col("message")),
             recover=[Step(lambda df: set_value(df, "error_message", JSON_ERROR))]),
        Step(lambda df: remove_fields(df.withColumn("event_time", time), "old_time"), fails=time.isNull(), recover=[]),
        Step(lambda df: set_template(df, "index_name", "logs-{{dataset}}-{{namespace}}")),
    ]


def ui_server_events(lines: DataFrame) -> DataFrame:
    """UI-server lines as events with the index they go to; every line gives one."""
    return run_steps(read_datasets(lines).where(F.col("dataset") == UI_DATASET), ui_server_steps()).select(
        "line_id", "file_path", "line_no", "shipped_at", "index_name", utc_date(F.col("event_time")).alias("event_date"), "event_time",
        "old_time", "log_level", "logger", F.col("pid").try_cast("bigint").alias("pid"), "message", "error_message")


def ingest_ui_server_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collect the UI-server dataset, decode it and append every event to ``logs-kibana.log-<namespace>``."""
    out_dir = out_dir or new_output_dir(spark, "ui-server")
    events = ui_server_events(read_table(spark, data_dir, "server_json_lines"))
    write_index(events, out_dir, ("index_name", "event_date"))
    return read_index(spark, out_dir, events.schema).select(
        "line_id", "index_name", "event_date", "event_time", "old_time", "log_level", "logger", "pid", "message", "error_message")


def write_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append parsed syslog events to ``logstash-syslog`` partitioned by event date; read back."""
    root = out_dir or new_output_dir(spark, "index")
    path = f"{root}/logstash-syslog"
    events = (syslog_records(spark, data_dir).filter(F.size("tags") == 0)
              .select("line_id", utc_date(F.col("event_time")).alias("event_date"), "event_time",
                      "logsource", "program", "pid", "message"))
    write_index(events, path, ("event_date",), mode="append")
    return read_index(spark, path, events.schema).select(
        "line_id", "event_date", "event_time", "logsource", "program", "pid", "message")


def reindex_rotated_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold live and rotated files in one job, add each file's day and sequence, and reindex by event date."""
    out_dir = out_dir or new_output_dir(spark, "reindex")
    events = structure_app_log(assemble_multiline(read_table(spark, data_dir, "app_lines")))
    fields = file_name_fields(F.col("file_path"))
    events = events.select(
        "event_id", "file_path", *[expr.alias(name) for name, expr in fields.items()],
        utc_date(F.col("event_time")).alias("event_date"), "event_time", "level", "logger",
        "node", "message", "n_lines")
    write_index(events, out_dir, ("event_date",))
    return read_index(spark, out_dir, events.schema).select(
        "event_id", "file_path", "file_day", "file_seq", "is_live", "event_date")


ARCHIVE_SCHEMA = ("event_id BIGINT, event_time TIMESTAMP, level STRING, logger STRING, "
                  "node STRING, message STRING, archive_day DATE")


def archive_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_records_per_file: int = 100_000) -> DataFrame:
    """Archive application events as gzip JSON lines by UTC day, then read the archive back."""
    out_dir = out_dir or new_output_dir(spark, "archive")
    events = structure_app_log(assemble_multiline(read_table(spark, data_dir, "app_lines")))
    events = events.select("event_id", "event_time", "level", "logger", "node", "message",
                           utc_date(F.col("event_time")).alias("archive_day"))
    write_archive(events, out_dir, "archive_day", max_records_per_file)
    return read_archive(spark, out_dir, ARCHIVE_SCHEMA).select(
        "event_id", "archive_day", "event_time", "level", "logger", "node", "message")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each syslog line to 'syslog' or 'parse_failures' and name its daily index."""
    return route_syslog(syslog_records(spark, data_dir)).select("line_id", "route", "index_name")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application lines as plain text events, blank lines skipped."""
    return non_blank_lines(read_table(spark, data_dir, "app_lines")).select(
        "line_id", "file_path", "line_no", "message")
