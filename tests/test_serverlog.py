import datetime as dt
import json

from logmill.operators.serverlog import (JSON_ERROR, decode_json, expand_dots, join_stack_trace,
                                         normalize_server_log)

SCHEMA = ("line_id BIGINT, file_path STRING, line_no BIGINT, dataset STRING, namespace STRING, "
          "shipped_at TIMESTAMP, message STRING")
SHIP = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
PATH = "/var/log/elasticsearch/n1/c1_server.json"


def obj(**kv):
    return json.dumps({k.replace("__", "."): v for k, v in kv.items()})


# Made-up server log objects.
MESSAGES = {
    1: obj(**{"@timestamp": "2024-01-02T10:15:00.042Z"}, level="INFO", component="a.b.C",
           cluster__name="c1", node__name="n1", event__dataset="elasticsearch.server",
           message="[orders/u9] created"),
    2: '{"message": "first", "message": "second", "event.dataset": "elasticsearch.server"}',
    3: '{"cluster.name": "dotted", "cluster": {"name": "nested", "uuid": "U"}, "event": {"dataset": "elasticsearch.server"}}',
    4: obj(event__dataset="elasticsearch.server", error__stack_trace=["a", "b", "c"], message="[gc][young][5][2]   pause\nmore"),
    5: obj(event__dataset="elasticsearch.server", error__stack_trace="x\ny", message="[gc][7] overhead, spent [412ms] collecting in the last [1.2s]"),
    6: '{"event.dataset": "elasticsearch.server", "message": "cut',
    7: "[1, 2, 3]",
    8: obj(event__dataset="elasticsearch.gc", message="other dataset"),
    9: obj(message="no dataset at all"),
    10: obj(event__dataset="elasticsearch.server", message="see [orders] x", level="",
            log__level="WARN", elasticsearch__index__name="preset", **{"@timestamp": "02/03/2024 07:44:47"}),
    11: obj(event__dataset="elasticsearch.server", message="[orders][0] x", **{"@timestamp": "2024-03-02T07:44:47+01:00"}),
    12: obj(event__dataset="elasticsearch.server", message="[[orders]] x"),
    13: obj(event__dataset="elasticsearch.server", message="[tenant_ä] x"),
    14: "",
    15: "{}",
}


def lines(spark, dataset_for=None):
    rows = [(i, PATH, i, (dataset_for or {}).get(i), "default", SHIP, m) for i, m in MESSAGES.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_json(spark):
    got = {r["line_id"]: r.asDict() for r in decode_json(lines(spark)).collect()}
    assert got[1]["is_object"] and got[1]["key_count"] == 7 and got[1]["message"] == "[orders/u9] created"
    assert got[2]["message"] == "second" and got[2]["key_count"] == 2
    for i in (6, 7, 14):
        assert not got[i]["is_object"] and got[i]["key_count"] is None
        assert got[i]["message"] == MESSAGES[i] and got[i]["error_message"] == JSON_ERROR
    assert got[15]["is_object"] and got[15]["key_count"] == 0


def test_expand_dots_dotted_wins(spark):
    got = {r["line_id"]: r.asDict() for r in expand_dots(lines(spark)).collect()}
    assert got[3]["cluster_name"] == "dotted" and got[3]["cluster_uuid"] == "U"
    assert got[3]["event_dataset"] == "elasticsearch.server"
    assert 6 not in got and 7 not in got


def test_join_stack_trace(spark):
    got = {r["line_id"]: (r["stack_trace"], r["n_frames"]) for r in join_stack_trace(lines(spark)).collect()}
    assert got == {4: ("a\nb\nc", 3), 5: ("x\ny", 2)}


def test_normalize(spark):
    rows = normalize_server_log(lines(spark, {6: "elasticsearch.server", 7: "elasticsearch.server"}))
    got = {r["line_id"]: r.asDict() for r in rows.collect()}
    assert 8 not in got
    assert got[1]["event_time"] == dt.datetime(2024, 1, 2, 10, 15, 0, 42000)
    assert (got[1]["index_name"], got[1]["index_id"]) == ("orders", "u9")
    assert got[1]["cluster_name"] == "c1" and got[1]["component"] == "a.b.C" and got[1]["log_level"] == "INFO"
    assert got[1]["service_type"] == "elasticsearch"
    assert got[4]["gc_young_one"] == "5" and got[4]["gc_young_two"] == "2"
    assert got[4]["message"] == "pause\nmore" and got[4]["stack_trace"] == "a\nb\nc"
    assert got[4]["index_name"] is None
    g = got[5]
    assert (g["gc_overhead_seq"], g["gc_collection_time"], g["gc_collection_unit"],
            g["gc_observation_time"], g["gc_observation_unit"]) == ("7", 412.0, "ms", 1.2, "s")
    assert got[6]["error_message"] == JSON_ERROR and got[6]["message"] == MESSAGES[6]
    assert got[6]["service_type"] == "elasticsearch"
    assert got[9]["error_message"] and got[9]["service_type"] is None and got[9]["event_time"] is None
    assert got[9]["message"] == "no dataset at all"
    assert got[10]["log_level"] == "WARN" and got[10]["index_name"] == "preset"
    assert got[10]["event_time"] is None
    assert got[11]["index_name"] == "orders" and got[11]["index_id"] is None
    assert got[11]["event_time"] == dt.datetime(2024, 3, 2, 6, 44, 47)
    assert got[12]["index_name"] is None and got[13]["index_name"] is None


def test_partly_dotted_keys_are_read(spark):
    # Made-up server log objects.
    texts = ['{"elasticsearch": {"node.name": "n1", "index.name": "i1"}, "message": "m"}',
             '{"elasticsearch.node": {"name": "n2"}, "elasticsearch": {"node.name": "lost", "node": {"id": "d2"}}}',
             '{"elasticsearch.index": {"name": "i9", "id": "u9"}}']
    rows = [(i, PATH, i, "elasticsearch.server", "default", SHIP, t) for i, t in enumerate(texts)]
    got = normalize_server_log(spark.createDataFrame(rows, SCHEMA)).orderBy("line_id").collect()
    assert [(r.node_name, r.node_id, r.index_name, r.index_id) for r in got] == [
        ("n1", None, "i1", None), ("n2", "d2", None, None), (None, None, "i9", "u9")]
