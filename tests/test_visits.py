import datetime as dt
from logmill.plans.visits import byte_percentiles, sessions, slow_requests
from tests.conftest import lines_df

START = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)


def test_pause_of_thirty_minutes_keeps_a_visit_together(spark):
    minutes = [0, 30, 60.001, 90.002, 90.002]
    rows = [(i, "10.0.0.1", agent, START + dt.timedelta(minutes=m), None if i == 0 else f"/{i}", None)
            for i, m in enumerate(minutes) for agent in (None, "")]
    events = spark.createDataFrame(rows, "line_id LONG, clientip STRING, agent STRING, event_time TIMESTAMP, request STRING, bytes LONG")
    got = {(r.agent, r.hits, r.bytes, r.entry_request, r.exit_request) for r in sessions(events).collect()}
    assert got == {(a, *rest) for a in (None, "") for rest in [(2, 0, None, "/1"), (1, 0, "/2", "/2"), (2, 0, "/3", "/4")]}


def test_byte_percentile_is_the_nearest_rank(spark):
    values = {"one": [7], "equal": [5] * 300, "wide": [k * 40_000 for k in range(250)], "hundred": list(range(100)), "more": list(range(101))}
    counts = spark.createDataFrame([(p, v) for p, vs in values.items() for v in vs], "path STRING, bytes LONG").groupBy("path", "bytes").count()
    got = {r.path: r.p99_bytes for r in byte_percentiles(counts.withColumnRenamed("count", "events")).collect()}
    assert got == {p: min(v for v in vs if 100 * sum(x <= v for x in vs) >= 99 * len(vs)) for p, vs in values.items()}


def test_slow_requests_parse_each_line_once(spark, tmp_path):
    # Made-up log lines.
    line = '10.0.0.1 - - [01/Mar/2024:10:00:00 +0000] "GET {} HTTP/1.1" 200 {} "-" "-"'
    messages = [line.format(f"/a?{k}", k) for k in range(1, 201)] + [line.format("/few", k) for k in range(99)] + ["no access line"]
    lines_df(spark, messages).write.parquet(str(tmp_path / "access_lines.parquet"))
    found = slow_requests(spark, str(tmp_path))
    assert sorted((r.line_id, r.path, r.p99_bytes, r.bytes) for r in found.collect()) == [(199, "/a", 198, 199), (200, "/a", 198, 200)]
    # The result comes from stored events, not from the lines again.
    assert found.inputFiles() and not any("access_lines" in f for f in found.inputFiles())
