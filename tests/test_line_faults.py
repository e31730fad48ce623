"""Lines with odd endings and JSON lines that are almost one object, made up for the tests."""

from pyspark.sql import functions as F

from logmill.functions.text import strip_line_end
from logmill.operators.serverlog import is_json_object


def test_one_carriage_return_goes(spark):
    lines = ["abc\r\r", "abc\r", "abc", "abc\r\u2028", "\r", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i INT, t STRING").orderBy("i")
    assert [r[0] for r in df.select(strip_line_end(F.col("t"))).collect()] == ["abc\r", "abc", "abc", "abc\r\u2028", "", ""]


def test_json_objects(spark):
    cases = {'{"a":1}': True, '{"a":1}\r': True, ' \t{"a":{"b":[1]}}\n': True, "{}": True, '{"a":1} {"b":2}': False, '{"a":1} x}': False,
             '{"a":1},{"b":2}': False, "[1]": False, '{"a":': False, "": False, "1": False, "null": False}
    df = spark.createDataFrame([(t,) for t in [*cases, None]], "t STRING")
    got = {r.t: r.ok for r in df.select("t", is_json_object(F.col("t")).alias("ok")).collect()}
    assert got == {**cases, None: False}
