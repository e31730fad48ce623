import glob
import gzip
import os

from pyspark.sql import functions as F

from logmill.plans import ingest
from logmill.sources.tables import read_table


def test_ingest_access_routes_every_line_once(spark, small_dir, tmp_path):
    out = str(tmp_path / "access")
    back = ingest.ingest_access_logs(spark, small_dir, out)
    total = read_table(spark, small_dir, "access_lines").count()
    assert back.count() == total
    assert back.select("line_id").distinct().count() == total
    assert back.filter((F.col("route") == "failures") != F.col("event_date").isNull()).count() == 0
    failures = back.filter(F.col("route") == "failures")
    assert failures.count() > 0
    for c in ("clientip", "event_time", "response", "bytes", "country_name", "city_name", "device", "os"):
        assert failures.filter(F.col(c).isNotNull()).count() == 0, c
    assert os.path.isdir(os.path.join(out, "route=failures"))
    # Appending again keeps the earlier rows: nothing is overwritten.
    again = ingest.ingest_access_logs(spark, small_dir, out)
    assert again.count() == 2 * total


def test_ingest_syslog_index_families(spark, small_dir, tmp_path):
    back = ingest.ingest_syslog(spark, small_dir, str(tmp_path / "syslog"))
    names = {r[0].rsplit("-", 1)[0] for r in back.select("index_name").distinct().collect()}
    assert names <= {"logstash-syslog", "logstash-parse-failures"}
    assert back.count() == read_table(spark, small_dir, "syslog_lines").count()


def test_dashboard_over_index_prunes_days(spark, small_dir, tmp_path):
    import datetime as dt
    from logmill.plans.access import access_dashboard_from_index
    out = str(tmp_path / "access")
    ingest.ingest_access_logs(spark, small_dir, out)
    start = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    end = dt.datetime(2024, 3, 16, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    panels = access_dashboard_from_index(spark, out, start, end)
    plan = panels._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(route" in plan and "event_date" in plan.split("PartitionFilters")[1]
    total = panels.filter(F.col("panel") == "total_visitors").first()["value"]
    from logmill.plans.access import time_range
    assert total == time_range(spark, small_dir, start, end).count()
