import datetime as dt


from logmill.operators.access import structure_access_log
from tests.conftest import lines_df

UTC = dt.timezone.utc

# Made-up access lines in the combined format (documentation address ranges).
GOOD = '192.0.2.7 - - [02/Jan/2024:10:15:00 +0100] "GET /a?b=1 HTTP/1.1" 404 512 "-" "ExampleBot/1.0"'


def parse(spark, messages):
    rows = structure_access_log(lines_df(spark, messages)).orderBy("line_id").collect()
    return [r.asDict() for r in rows]


def test_good_line_fields_and_utc(spark):
    (r,) = parse(spark, [GOOD])
    assert r["tags"] == []
    assert r["clientip"] == "192.0.2.7"
    assert r["ident"] is None and r["auth"] is None
    assert r["event_time"] == dt.datetime(2024, 1, 2, 9, 15, 0)
    assert (r["verb"], r["request"], r["httpversion"]) == ("GET", "/a?b=1", "1.1")
    assert r["response"] == 404 and r["bytes"] == 512
    assert r["referrer"] is None and r["agent"] == "ExampleBot/1.0"
    assert r["message"] == GOOD


def test_dash_bytes_empty_agent_crlf_and_large_bytes(spark):
    rows = parse(spark, [
        '192.0.2.8 - bob [01/Mar/2024:00:00:01 +0000] "GET / HTTP/1.0" 304 - "" ""\r',
        '192.0.2.9 - - [01/Mar/2024:00:00:02 -0530] "POST /x" 200 3000000000 "http://r/" "A B"  ',
    ])
    assert rows[0]["tags"] == [] and rows[0]["bytes"] is None
    assert rows[0]["agent"] == "" and rows[0]["referrer"] == "" and rows[0]["auth"] == "bob"
    assert rows[0]["message"].endswith("\r")
    assert rows[1]["bytes"] == 3_000_000_000
    assert rows[1]["event_time"] == dt.datetime(2024, 3, 1, 5, 30, 2)
    assert (rows[1]["verb"], rows[1]["request"], rows[1]["httpversion"]) == ("POST", "/x", None)


def test_request_forms(spark):
    def req(field):
        return f'192.0.2.1 - - [01/Mar/2024:00:00:00 +0000] "{field}" 400 1 "-" "-"'
    rows = parse(spark, [req("-"), req("\\x16\\x03\\x01"), req("GET /a b HTTP/1.1"), req("")])
    assert [(r["verb"], r["request"], r["httpversion"]) for r in rows] == [
        (None, None, None), (None, "\\x16\\x03\\x01", None),
        (None, "GET /a b HTTP/1.1", None), (None, "", None)]
    assert all(r["tags"] == [] for r in rows)


def test_junk_is_tagged_and_kept(spark):
    junk = ["", "GET / HTTP/1.1", GOOD[:40], GOOD + GOOD, "\x00\x01binary",
            GOOD.replace("Jan", "Foo"), GOOD.replace(" 404 ", " 40 ")]
    rows = parse(spark, junk)
    assert len(rows) == len(junk)
    for r, m in zip(rows, junk):
        assert r["tags"] == ["_grokparsefailure"]
        assert r["message"] == m
        assert r["clientip"] is None and r["event_time"] is None and r["response"] is None


def test_repeated_lines_each_kept(spark):
    rows = parse(spark, [GOOD, GOOD, GOOD])
    assert len(rows) == 3 and len({r["line_id"] for r in rows}) == 3
