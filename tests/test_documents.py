import datetime as dt
import json

from logmill.operators.documents import fields_of, nested
from logmill.operators.serverlog import server_documents
from logmill.plans.ingest import index_server_documents

SCHEMA = ("line_id BIGINT, file_path STRING, line_no BIGINT, dataset STRING, namespace STRING, "
          "shipped_at TIMESTAMP, message STRING")
SERVER = "elasticsearch.server"


def table(spark, rows):
    """Made-up server lines from (dataset, text) pairs, numbered from 0."""
    shipped = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, "f", i, d, "default", shipped, t) for i, (d, t) in enumerate(rows)], SCHEMA)


def test_dotted_keys_beat_nested_ones_at_any_depth():
    assert nested({"a": {"b": {"c": 1, "d": 2}, "b.c": 3}, "a.b": {"c": 4, "e": 5}, "a.b.c": 6}) == {"a": {"b": {"c": 6, "d": 2, "e": 5}}}
    assert nested({"x.y": None, "x": {"y": 1}, "..": 2, "l": [{"p.q": 1}, None]}) == {"x": {"y": 1}, "..": 2, "l": [{"p": {"q": 1}}]}


def test_fields_of_odd_documents():
    got = {f: (k, t) for f, k, t in fields_of('{"n": 1.50, "n2": [1e3, "1e3", true, [false]], "o": {}, "e": [], "z": null, "s": "", "u": "\\ud800", "n": 2.0}')}
    assert got == {"n": (["number"], ["2.0"]), "n2": (["number", "string", "boolean"], ["1e3", "1e3", "true", "false"]),
                   "o": (["object"], []), "s": (["string"], [""]), "u": (["string"], ["?"])}
    for text in (None, "", "[1]", "{", '{"a": NaN}', '{"a":' * 100000):
        assert fields_of(text) is None
    assert fields_of("{}") == []


def test_documents_keep_undeclared_fields(spark):
    # Made-up log objects.
    rows = [
        (SERVER, json.dumps({"@timestamp": "2024-01-02T10:15:00+01:00", "level": "INFO", "cluster": {"name": "c1", "x": 1}, "message": "[idx/u1] up",
                             "process": {"pid": 4}, "tags": ["a", "b"], "elasticsearch": {"node.name": "n1"}, "error.stack_trace": ["e", "f"]})),
        (SERVER, "no json"),
        (None, '{"level": "WARN", "message": "m", "cluster.name": "c2", "error": {"stack_trace": ["g", "h"], "message": "old"}, "@timestamp": "1/2/2024"}'),
        (SERVER, '{"message": "[gc][7] overhead, spent [1.50s] collecting in the last [2.0s]", "@timestamp": "1/2/2024"}'),
        ("elasticsearch.gc", '{"message": "dropped"}'),
    ]
    got = {r.line_id: {k: v if len(v) > 1 else v[0] for k, v in r.document.items()} for r in server_documents(table(spark, rows)).collect()}
    same = {"service.type": "elasticsearch", "event.dataset": SERVER}
    assert got == {
        0: same | {"@timestamp": "2024-01-02T09:15:00.000Z", "log.level": "INFO", "elasticsearch.cluster.name": "c1", "message": "[idx/u1] up",
                   "process.pid": "4", "tags": ["a", "b"], "elasticsearch.node.name": "n1", "error.stack_trace": "e\nf",
                   "elasticsearch.index.name": "idx", "elasticsearch.index.id": "u1"},
        1: same | {"message": "no json", "error.message": "Error while parsing JSON"},
        2: {"level": "WARN", "message": "m", "cluster.name": "c2", "error.stack_trace": "g\nh", "error.message": "no dataset", "@timestamp": "1/2/2024"},
        3: same | {"message": "[gc][7] overhead, spent [1.50s] collecting in the last [2.0s]", "@timestamp": "1/2/2024",
                   **{f"elasticsearch.server.gc.{k}": v for k, v in {
                       "overhead_seq": "7", "collection_duration.time": "1.50", "collection_duration.unit": "s",
                       "observation_duration.time": "2.0", "observation_duration.unit": "s"}.items()}},
    }


def test_index_returns_every_value(spark, small_dir, tmp_path):
    out = index_server_documents(spark, small_dir, str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    assert out.columns == ["line_id", "field", "value"]
    assert out.count() == sum(len(v) for r in stored.collect() for v in r.document.values())
    assert {"trace.id", "process.pid"} & {r.field for r in out.select("field").distinct().collect()}
