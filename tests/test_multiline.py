
from logmill.operators.applog import structure_app_log
from logmill.operators.multiline import assemble_multiline, fold_stack_traces
from tests.conftest import lines_df

# Made-up application log lines with a stack trace.
FILE_A = [
    "  at a.b.C.run(C.java:1)",               # continuation before the first start
    "[2024-01-02T10:15:00,042][WARN ][a.b.Worker   ] [node-1] task failed\r",
    "java.lang.IllegalStateException: closed",
    "\tat a.b.Worker.run(Worker.java:10)",
    "",
    "Caused by: java.io.IOException: gone",
    "[2024-01-02T10:15:01.500+01:00][INFO ][ui.server] ready",
    "[2024-01-02T10:15:02,000][DEBUG][x.y] [[not-a-node]] text",
]
FILE_B = ["more text for b", "[2024-01-03T00:00:00,000][ERROR][b.c] [n2] boom"]


def both_files(spark):
    return lines_df(spark, FILE_A, "/var/log/a.log", 1).unionByName(lines_df(spark, FILE_B, "/var/log/b.log", 100))


def test_assemble_events_and_independence_of_chunks(spark):
    results = []
    for chunk in (100_000, 3, 2, 1):
        ev = assemble_multiline(both_files(spark), chunk_lines=chunk)
        results.append(sorted((r["event_id"], r["file_path"], r["first_line_no"], r["n_lines"], r["message"])
                              for r in ev.collect()))
    assert all(r == results[0] for r in results)
    got = {r[0]: r for r in results[0]}
    assert set(got) == {1, 2, 7, 8, 100, 101}
    assert got[1][3] == 1 and got[100][3] == 1
    assert got[2][3] == 5
    assert got[2][4] == ("[2024-01-02T10:15:00,042][WARN ][a.b.Worker   ] [node-1] task failed\n"
                         "java.lang.IllegalStateException: closed\n\tat a.b.Worker.run(Worker.java:10)\n\n"
                         "Caused by: java.io.IOException: gone")


def test_fold_stack_traces(spark):
    ev = {r["event_id"]: r for r in fold_stack_traces(both_files(spark), chunk_lines=2).collect()}
    assert set(ev) == {1, 2, 3, 6, 7, 8, 100, 101}
    assert ev[3]["n_lines"] == 3 and ev[3]["message"].endswith("\n")


def test_structure_app_log(spark):
    ev = structure_app_log(assemble_multiline(both_files(spark)))
    rows = {r["event_id"]: r.asDict() for r in ev.collect()}
    import datetime as dt
    assert rows[1]["tags"] == ["_grokparsefailure"] and rows[1]["message"] == FILE_A[0]
    assert rows[100]["tags"] == ["_grokparsefailure"]
    r = rows[2]
    assert (r["level"], r["logger"], r["node"]) == ("WARN", "a.b.Worker", "node-1")
    assert r["event_time"] == dt.datetime(2024, 1, 2, 10, 15, 0, 42000)
    assert r["message"].startswith("task failed\njava.lang.IllegalStateException")
    r = rows[7]
    assert r["node"] is None and r["message"] == "ready"
    assert r["event_time"] == dt.datetime(2024, 1, 2, 9, 15, 1, 500000)
    r = rows[8]
    assert (r["node"], r["message"]) == ("[not-a-node", "] text")
    assert rows[101]["node"] == "n2" and rows[101]["message"] == "boom"
