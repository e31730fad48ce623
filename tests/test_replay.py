import datetime as dt

import pytest

from logmill.functions.extract import Patterns
from logmill.functions.grok import evaluate_once
from logmill.operators.syslog import structure_syslog
from logmill.plans.replay import  replay_syslog_failures
from pyspark.sql import functions as F

PARTS = {"N": r"\d+", "W": r"[a-z]*", "PAIR": "%{W:key}=%{N:value:int}"}


def test_first_matching_pattern_gives_the_fields(spark):
    patterns = Patterns({"pair": "%{PAIR}", "tagged": r"<%{PAIR:all}>", "word": "%{W:key}"}, PARTS)
    texts = ["a=1", "<b=22>", "word", "", "a=1 ", None, "=99999999999"]
    df = evaluate_once(spark.createDataFrame([(t,) for t in texts], "t STRING"), {"m": patterns.match(F.col("t"))})
    got = df.select("m.pattern", *(patterns.field(F.col("m"), f) for f in ("key", "value", "all"))).collect()
    assert [tuple(r) for r in got] == [
        ("pair", "a", 1, None), ("tagged", "b", 22, "b=22"), ("word", "word", None, None), ("word", "", None, None),
        (None, None, None, None), (None, None, None, None), ("pair", "", None, None)]


def test_patterns_found_anywhere_and_separators_in_the_text(spark):
    patterns = Patterns({"n": r"\[%{N:n}\]%{ANY:rest}"}, PARTS | {"ANY": r"[\s\S]*"}, anywhere=True)
    df = evaluate_once(spark.createDataFrame([("x\n[1]a\0b[2]",)], "t STRING"), {"m": patterns.match(F.col("t"))})
    assert tuple(df.select(patterns.field(F.col("m"), "n"), patterns.field(F.col("m"), "rest")).first()) == ("1", "a\0b[2]")


def test_plain_groups_are_refused():
    with pytest.raises(ValueError):
        Patterns({"p": "(a)%{N:n}"}, PARTS)


# Made-up syslog lines that the normal pattern refuses.
LINES = ["2024-03-05T10:00:00,250+02:00 web1 sshd[12]: hello \r", "Mar  5 10:00:00 web1 last message repeated 3 times",
         "\t web1 /usr/bin/x: tail", "cut off", "", "2024-13-05T10:00:00Z web1 a: b", "Feb 31 10:00:00 web1 last message repeated 3 times"]


def test_every_failure_is_in_one_index(spark, small_dir):
    rows = replay_syslog_failures(spark, small_dir).collect()
    failed = structure_syslog(spark.read.parquet(f"{small_dir}/syslog_lines.parquet")).where("size(tags) > 0")
    assert sorted(r.line_id for r in rows) == sorted(r.line_id for r in failed.collect())
