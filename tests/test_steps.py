import datetime as dt

from pyspark.sql import functions as F

from logmill.functions.dates import parse_date
from logmill.plans.ingest import ingest_ui_server_logs, ui_server_events


def test_dates_are_tried_in_order(spark):
    texts = ["2024-03-01T10:00:00,5+02:00", "01/02/2024 03:04:05", "31/02/2024 03:04:05", "soon", None]
    got = spark.createDataFrame([(t,) for t in texts], "t STRING").select(parse_date(F.col("t"), ["ISO8601", "dd/MM/yyyy HH:mm:ss"]))
    assert [r[0] for r in got.collect()] == [dt.datetime(2024, 3, 1, 8, 0, 0, 500000), dt.datetime(2024, 2, 1, 3, 4, 5), None, None, None]


def test_ui_server_events(spark):
    # Made-up UI-server lines.
    texts = ['{"@timestamp": "2024-03-01T10:00:00.5Z", "log": {"level": "INFO", "logger": "http"}, "log.level": "WARN", "process": {"pid": 7}, "message": "m"}',
             '{"@timestamp": "01/02/2024 03:04:05", "error": {"message": "e"}}', '{"@timestamp": "soon"}', "{cut", "{}"]
    shipped = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    path = "/var/log/kibana/ui-1/kibana.json"
    rows = [(i, path, i, "kibana.log", "prod", shipped, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id LONG, file_path STRING, line_no LONG, dataset STRING, namespace STRING, shipped_at TIMESTAMP, message STRING")
    got = [(r.event_time, r.old_time, r.log_level, r.logger, r.pid, r.message, r.error_message) for r in ui_server_events(lines).orderBy("line_id").collect()]
    assert got == [(dt.datetime(2024, 3, 1, 10, 0, 0, 500000), None, "WARN", "http", 7, "m", None),
                   (dt.datetime(2024, 2, 1, 3, 4, 5), None, None, None, None, None, "e"),
                   (None, "soon", None, None, None, None, None), (None, None, None, None, None, "{cut", "Error while parsing JSON"),
                   (None,) * 7]


def test_ui_server_job_keeps_every_line(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/server_json_lines.parquet").where("dataset = 'kibana.log'")
    rows = ingest_ui_server_logs(spark, small_dir)
    assert rows.count() == lines.count() > 0
    assert {r.index_name for r in rows.select("index_name").distinct().collect()} <= {"logs-kibana.log-default", "logs-kibana.log-prod"}
