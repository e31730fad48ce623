import datetime as dt
from logmill.plans.outages import bad_minutes, outage_suspects, suspects

AT = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def minute(k, second=0):
    return AT + dt.timedelta(minutes=k, seconds=second)


def access_df(spark, rows):
    return spark.createDataFrame(rows, "event_time TIMESTAMP, response INT")


def test_bad_minutes_need_two_errors_and_a_tenth(spark):
    rows = [(minute(0), 500), (minute(0, 59), 599)]
    rows += [(minute(1), 503), (minute(1), 200)]
    rows += [(minute(2), 502)] * 2 + [(minute(2), 200)] * 18
    rows += [(minute(3), 502)] * 2 + [(minute(3), 200)] * 19
    rows += [(minute(4), None), (minute(4), 600), (minute(4), 499)]
    found = {r.minute.minute for r in bad_minutes(access_df(spark, rows)).collect()}
    assert found == {0, 2}


def test_lift_compares_a_pattern_with_all_logs(spark):
    logs = spark.createDataFrame(
        [("syslog", "disk full", minute(0))] * 2 + [("app", "disk full", minute(5))]
        + [("app", "ok", minute(0)), ("app", "ok", minute(5)), ("app", "ok", None)], "source STRING, pattern STRING, event_time TIMESTAMP")
    bad = bad_minutes(access_df(spark, [(minute(0), 500)] * 2))
    got = {(r.source, r.pattern): (r.events, r.bad_events, round(r.lift, 6)) for r in suspects(logs, bad).collect()}
    assert got == {("syslog", "disk full"): (2, 2, round(5 / 3, 6)), ("app", "ok"): (2, 1, round(5 / 6, 6))}
    assert suspects(logs, bad.limit(0)).count() == 0 and suspects(logs.limit(0), bad).count() == 0
