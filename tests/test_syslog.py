import datetime as dt

from logmill.operators.syslog import structure_syslog, suppress_repeats, suppress_repeats_by_window
from tests.conftest import lines_df

# Made-up syslog lines.
LINES = [
    "Jan  2 10:15:00 host-a cron[41]: job started",
    "Jan 02 10:15:01 host-a kernel: [ 12.5] link up",
    "Mar 10 23:59:59 gw-1 /usr/lib/überwachung/agentd[7]: ok",
    "Mar 10 23:59:59 gw-1 org.example.daemon: Mar  1 00:00:00 inner-host x[1]: nested",
    "Mar 11 00:00:00 gw-1 prog[12]:",
    "Mar 11 00:00:00 gw-1 prog[12]: ",
    "Mar  3 08:11:15 mq",
    "\tdb-001 kernel: text",
    "2024-03-20T05:29:02.743684+00:00 app-002 agent: heartbeat",
    "Mar  3 08:11:15 host last message repeated 3 times",
    "Feb 30 10:00:00 host prog: impossible day",
    "Mar 11 00:00:00 gw-1 prog:nospace",
]


def test_parse_cases(spark):
    rows = [r.asDict() for r in structure_syslog(lines_df(spark, LINES)).orderBy("line_id").collect()]
    ok = [r for r in rows if r["tags"] == []]
    assert [r["line_id"] for r in ok] == [1, 2, 3, 4, 5, 6]
    assert rows[0]["event_time"] == dt.datetime(2024, 1, 2, 10, 15, 0)
    assert (rows[0]["logsource"], rows[0]["program"], rows[0]["pid"], rows[0]["message"]) == (
        "host-a", "cron", 41, "job started")
    assert rows[1]["pid"] is None and rows[1]["message"] == "[ 12.5] link up"
    assert rows[2]["program"] == "/usr/lib/überwachung/agentd"
    assert rows[3]["program"] == "org.example.daemon" and rows[3]["message"].startswith("Mar  1")
    assert rows[4]["message"] == "" and rows[5]["message"] == ""
    for r in rows[6:]:
        assert r["tags"] == ["_grokparsefailure"] and r["event_time"] is None and r["program"] is None
        assert r["message"] == LINES[r["line_id"] - 1]


def test_clock_step_back_keeps_order(spark):
    df = structure_syslog(lines_df(spark, ["Mar  1 10:00:05 h p: a", "Mar  1 10:00:03 h p: b"]))
    rows = df.orderBy("line_id").collect()
    assert rows[0]["event_time"] > rows[1]["event_time"]


def test_suppress_repeats_matches_window_version(spark):
    msgs = ["Mar  1 10:00:0%d h p: same" % (i % 10) for i in range(30)] + [
        "Mar  1 09:00:00 h p: same", "Mar  1 09:00:00 h p: Same", "Mar  1 09:00:00 h2 p: same"]
    events = structure_syslog(lines_df(spark, msgs)).select(
        "line_id", "logsource", "program", "message", "event_time")
    from pyspark.sql import functions as F
    order = [F.col("event_time"), F.col("line_id")]
    fast = {(r["logsource"], r["message"]): (r["line_id"], r["repeats"]) for r in
            suppress_repeats(events, ["logsource", "program", "message"], order).collect()}
    slow = {(r["logsource"], r["message"]): r["line_id"] for r in
            suppress_repeats_by_window(events, ["logsource", "program", "message"], order).collect()}
    assert {k: v[0] for k, v in fast.items()} == slow
    assert fast[("h", "same")] == (31, 31)
    assert fast[("h", "Same")][1] == 1 and fast[("h2", "same")][1] == 1
