"""Dead letters: stored lines that did not parse are tried again with further patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logmill.operators.access import failed_only
from logmill.operators.syslog import retry_syslog
from logmill.plans.ingest import FAILURE_INDEX, SYSLOG_INDEX
from logmill.plans.syslog import SYSLOG_YEAR, SYSLOG_ZONE, syslog_records
from logmill.session import new_output_dir
from logmill.sources.commits import commit_step, live_batches, read_live, read_table_at
from logmill.sources.sinks import daily_index_name

COLUMNS = ("line_id", "shipped_at", "pattern", "event_time", "logsource", "program", "pid", "message", "index_name")
STORED = ("line_id BIGINT, shipped_at TIMESTAMP, pattern STRING, event_time TIMESTAMP, logsource STRING, "
          "program STRING, pid INT, message STRING, index_name STRING")


def store_failures(failures: DataFrame, store: str) -> None:
    """Append lines that did not parse to the failure index of the day on which they were shipped."""
    rows = failures.withColumn("pattern", F.lit(None).cast("string")).withColumn(
        "index_name", daily_index_name(FAILURE_INDEX, F.col("shipped_at")))
    commit_step(failures.sparkSession, store, {"failures": rows.select(*COLUMNS)}, partition_by=("index_name",))


def replay_failures(spark: SparkSession, store: str) -> None:
    """Move failures that parse now to the syslog index of their day.

    The move is one step: no line is in both indexes or in neither, also if the job breaks.
    Without any line to move, nothing is written.
    """
    batches = live_batches(spark, store, "failures")
    tried = retry_syslog(read_table_at(spark, store, batches, STORED).drop("index_name"), SYSLOG_YEAR, SYSLOG_ZONE)
    recovered = tried.where("pattern IS NOT NULL").withColumn("index_name", daily_index_name(SYSLOG_INDEX, F.col("event_time")))
    if recovered.isEmpty():
        return
    rest = tried.where("pattern IS NULL").withColumn("index_name", daily_index_name(FAILURE_INDEX, F.col("shipped_at")))
    commit_step(spark, store, {"syslog": recovered.select(*COLUMNS), "failures": rest.select(*COLUMNS)}, batches, ("index_name",))


def replay_syslog_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store all syslog parse failures, replay them and return where each line is now."""
    store = out_dir or new_output_dir(spark, "replay")
    store_failures(failed_only(syslog_records(spark, data_dir)), store)
    replay_failures(spark, store)
    both = read_live(spark, store, "syslog", STORED).unionByName(read_live(spark, store, "failures", STORED))
    return both.select("line_id", "pattern", "index_name", "event_time", "logsource", "program", "pid", "message")
