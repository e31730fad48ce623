import datetime as dt
import json

from pyspark.sql import functions as F

from logmill.operators.applog import filter_severity, format_json_line, format_pattern_line, structure_app_log
from logmill.operators.multiline import assemble_multiline
from tests.conftest import lines_df

THRESHOLDS = {"plugins": "INFO", "elasticsearch": "WARN"}


def test_filter_severity_longest_prefix(spark):
    rows = [(1, "plugins.x", "DEBUG"), (2, "plugins.x", "info "), (3, "elasticsearch.a", "INFO"),
            (4, "elasticsearch", "warn"), (5, "pluginsX", "DEBUG"), (6, "other", "TRACE"),
            (7, "other", "weird"), (8, "elasticsearchy", "INFO"), (9, "elasticsearch.b", "FATAL")]
    df = spark.createDataFrame(rows, "event_id BIGINT, logger STRING, level STRING")
    kept = {r["event_id"]: r["threshold"] for r in filter_severity(df, THRESHOLDS, "INFO").collect()}
    assert kept == {2: "INFO", 4: "WARN", 7: "INFO", 8: "INFO", 9: "WARN"}


def test_json_lines_round_trip(spark):
    ts = dt.datetime(2024, 1, 2, 10, 15, 0, 42000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, "warn", "a.b", None, 'line1\nline2 "q"'), (ts, "INFO", "c", "n1", "x")],
                               "t TIMESTAMP, level STRING, logger STRING, node STRING, message STRING")
    out = [json.loads(r[0]) for r in df.select(format_json_line(
        F.col("t"), F.col("level"), F.col("logger"), F.col("node"), F.col("message"))).collect()]
    assert out[0] == {"@timestamp": "2024-01-02T10:15:00.042Z", "log.level": "WARN", "log.logger": "a.b",
                      "message": 'line1\nline2 "q"'}
    assert out[1]["node.name"] == "n1"


def test_pattern_lines_parse_back(spark):
    ts = dt.datetime(2024, 1, 2, 10, 15, 0, 42000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, "WARN", "a.b.Worker", "node-1", "task failed\nmore"),
                                (ts, "INFO", "x" * 30, None, "ready")],
                               "t TIMESTAMP, level STRING, logger STRING, node STRING, message STRING")
    text = df.select(format_pattern_line(F.col("t"), F.col("level"), F.col("logger"), F.col("node"),
                                         F.col("message")).alias("message"))
    lines = [m for r in text.collect() for m in r[0].split("\n")]
    parsed = structure_app_log(assemble_multiline(lines_df(spark, lines))).orderBy("event_id").collect()
    assert [(p["level"], p["logger"], p["node"], p["message"]) for p in parsed] == [
        ("WARN", "a.b.Worker", "node-1", "task failed\nmore"), ("INFO", "x" * 30, None, "ready")]
    assert parsed[0]["event_time"] == dt.datetime(2024, 1, 2, 10, 15, 0, 42000)
