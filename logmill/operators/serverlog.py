"""JSON server logs to normalised search-node events.

The steps, in order: decode the JSON text and merge its keys into the
event (last duplicate key wins; text that is not an object keeps the raw
message and an error); expand dotted keys, the dotted spelling beating the
nested one; join array stack traces; drop lines of other datasets; extract
GC figures or a leading index reference from the message; parse the time;
copy the flat fields to their standard names.

The JSON is decoded once with ``from_json`` into a declared struct that
lists all spellings of every field used, so the whole pipeline is one
projection and one filter — no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logmill.functions.dates import iso8601_millis, parse_iso8601
from logmill.functions.extract import Patterns
from logmill.functions.grok import evaluate_once
from logmill.operators.documents import FIELD_LIST, document_fields, field_value, spelled_schema

JSON_ERROR = "Error while parsing JSON"
PIPELINE_ERROR = "cannot evaluate the dataset condition: the event has no event.dataset"
SERVER_DATASET = "elasticsearch.server"
SERVICE_TYPE = "elasticsearch"

# Fields read from a server log object.
DECODED_SCHEMA = spelled_schema([
    "@timestamp", "message", "level", "component", "log.level", "event.dataset",
    "cluster.name", "cluster.uuid", "node.name", "node.id", "error.stack_trace", "error.message",
    "elasticsearch.component", "elasticsearch.index.name", "elasticsearch.index.id",
    "elasticsearch.cluster.name", "elasticsearch.cluster.uuid", "elasticsearch.node.name", "elasticsearch.node.id"])
# Only used to tell an array stack trace from a string one.
STACK_ARRAY_SCHEMA = spelled_schema(["error.stack_trace"], "ARRAY<STRING>")

# What a server message may report, tried in this order: garbage collection, or a leading [index] or [index/id].
REPORTS = Patterns({
    "overhead": r"\[gc\]\[%{NUMBER:gc_overhead_seq}\] overhead, spent \[%{NUMBER:gc_collection_time}%{UNIT:gc_collection_unit}\] "
                r"collecting in the last \[%{NUMBER:gc_observation_time}%{UNIT:gc_observation_unit}\]",
    "young": r"\[gc\]\[young\]\[%{NUMBER:gc_young_one}\]\[%{NUMBER:gc_young_two}\]\s*%{REST:rest}",
    "index": r"\A\[%{NAME:index_name}(?:\]|/%{ID:index_id}\])",
}, {"NUMBER": r"[+-]?\d++(?:\.\d++)?", "UNIT": r".*?", "REST": r"[\s\S]*", "NAME": r"[a-zA-Z0-9_.-]*", "ID": r"[^\]]*"}, anywhere=True)
GC_FIELDS = ("gc_overhead_seq", "gc_collection_time", "gc_collection_unit", "gc_observation_time",
             "gc_observation_unit", "gc_young_one", "gc_young_two")
GC_TIMES = ("gc_collection_time", "gc_observation_time")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object."""
    t = F.trim(text, F.lit(" \t\r\n"))
    # Inside brackets, one object makes an array of one; anything after it makes more or is no JSON.
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return F.coalesce(t.startswith("{") & one, F.lit(False))


def decode(lines: DataFrame, message: str = "message") -> DataFrame:
    """Add ``_obj`` (is a JSON object) and ``_j`` (the decoded struct), once per row."""
    text = F.col(message)
    return evaluate_once(lines, {
        "_obj": is_json_object(text),
        "_j": F.from_json(text, DECODED_SCHEMA),
    })


def decode_json(lines: DataFrame) -> DataFrame:
    """Per line: ``is_object``, decoded ``message`` (raw text for non-objects),
    ``key_count`` (distinct top-level keys) and ``error_message``."""
    d = decode(lines)
    j = F.col("_j")
    obj = F.col("_obj")
    return d.select(
        "line_id",
        obj.alias("is_object"),
        F.when(obj, j["message"]).otherwise(F.col("message")).alias("message"),
        F.when(obj, F.size(F.array_distinct(F.json_object_keys("message")))).alias("key_count"),
        F.when(obj, field_value(j, "error.message")).otherwise(F.lit(JSON_ERROR)).alias("error_message"),
    )


def expand_dots(lines: DataFrame) -> DataFrame:
    """Dotted and nested spellings resolved to one value each (JSON objects only)."""
    d = decode(lines).filter(F.col("_obj"))
    j = F.col("_j")
    return d.select(
        "line_id",
        field_value(j, "cluster.name").alias("cluster_name"),
        field_value(j, "cluster.uuid").alias("cluster_uuid"),
        field_value(j, "node.name").alias("node_name"),
        field_value(j, "log.level").alias("log_level"),
        field_value(j, "event.dataset").alias("event_dataset"),
    )


def joined_stack_trace(decoded: Column, message: Column) -> Column:
    """``error.stack_trace`` as one string: array elements joined by newlines, strings as they are.

    A value read as text that starts with ``[`` may be an array; only then
    is the line decoded again with an array type to tell the two apart.
    """
    as_text = field_value(decoded, "error.stack_trace")
    arrays = F.from_json(message, STACK_ARRAY_SCHEMA)
    as_array = field_value(arrays, "error.stack_trace")
    return F.when(F.ltrim(as_text).startswith("["),
                  F.coalesce(F.array_join(as_array, "\n"), as_text)).otherwise(as_text)


def join_stack_trace(lines: DataFrame) -> DataFrame:
    """Stack traces of JSON objects that have one, with their number of lines."""
    d = decode(lines).filter(F.col("_obj"))
    st = d.select("line_id", joined_stack_trace(F.col("_j"), F.col("message")).alias("stack_trace"))
    st = st.filter(F.col("stack_trace").isNotNull())
    return st.withColumn("n_frames", F.size(F.split("stack_trace", "\n")).cast("int"))


def normalize_server_log(lines: DataFrame, keep_report: bool = False) -> DataFrame:
    """Normalise JSON server-log lines (input: ``line_id``, ``dataset``, ``message``, ...).

    Lines of another dataset are dropped.  Lines whose dataset cannot be
    told at all are kept with ``error_message`` set and every other field
    null, as the pipeline stops there.  Other input columns are carried.
    ``keep_report`` adds the kind of a GC report and its times as written.
    """
    d = decode(lines)
    j = F.col("_j")
    obj = F.col("_obj")
    decoded_dataset = F.when(obj, field_value(j, "event.dataset"))
    d = d.withColumn("_dataset", F.coalesce(decoded_dataset, F.col("dataset")))
    d = d.filter(F.col("_dataset").isNull() | (F.col("_dataset") == SERVER_DATASET))
    failed = F.col("_dataset").isNull()

    msg0 = F.when(obj, j["message"]).otherwise(F.col("message"))
    json_err = F.when(~obj, F.lit(JSON_ERROR)).otherwise(field_value(j, "error.message"))
    staged = evaluate_once(d, {"_msg0": msg0, "_json_err": json_err})
    staged = evaluate_once(staged, {"_report": REPORTS.match(F.col("_msg0"))})

    def reported(field: str) -> Column:
        return REPORTS.field(F.col("_report"), field)

    def flat(field: str) -> Column:
        return F.when(obj, field_value(j, field))

    def copy(src: Column, existing: Column) -> Column:
        return F.coalesce(F.nullif(src, F.lit("")), existing)

    fields = {
        "event_time": F.when(obj, parse_iso8601(j["@timestamp"])),
        "message": F.coalesce(reported("rest"), F.col("_msg0")),
        "dataset": F.col("_dataset"),
        "service_type": F.lit(SERVICE_TYPE),
        "log_level": copy(flat("level"), flat("log.level")),
        "error_message": F.col("_json_err"),
        "stack_trace": F.when(obj, joined_stack_trace(j, F.col("message"))),
        "cluster_name": copy(flat("cluster.name"), flat("elasticsearch.cluster.name")),
        "cluster_uuid": copy(flat("cluster.uuid"), flat("elasticsearch.cluster.uuid")),
        "node_name": copy(flat("node.name"), flat("elasticsearch.node.name")),
        "node_id": copy(flat("node.id"), flat("elasticsearch.node.id")),
        "component": copy(flat("component"), flat("elasticsearch.component")),
        "index_name": F.coalesce(flat("elasticsearch.index.name"), F.nullif(reported("index_name"), F.lit(""))),
        "index_id": F.coalesce(flat("elasticsearch.index.id"), F.nullif(reported("index_id"), F.lit(""))),
    }
    for k in GC_FIELDS:
        fields[k] = reported(k).try_cast("double") if k in GC_TIMES else reported(k)
    if keep_report:
        fields["gc_kind"] = F.when(F.col("_report.pattern") != "index", F.col("_report.pattern"))
        fields |= {f"{k}_text": reported(k) for k in GC_TIMES}
    carried = [c for c in lines.columns if c not in ("message", "dataset")]
    out_cols = []
    for k, expr in fields.items():
        if k == "message":
            out_cols.append(F.when(failed, F.col("_msg0")).otherwise(expr).alias(k))
        elif k == "error_message":
            out_cols.append(F.when(failed, F.coalesce(F.nullif(expr, F.lit("")),
                                                      F.lit(PIPELINE_ERROR))).otherwise(expr).alias(k))
        else:
            out_cols.append(F.when(~failed, expr).alias(k))
    return staged.select(*carried, *out_cols, failed.alias("pipeline_failed"))


# Normalised columns and the document fields that they become.
DOCUMENT_FIELDS = {
    "message": "message", "dataset": "event.dataset", "service_type": "service.type", "log_level": "log.level",
    "error_message": "error.message",
    "cluster_name": "elasticsearch.cluster.name", "cluster_uuid": "elasticsearch.cluster.uuid",
    "node_name": "elasticsearch.node.name", "node_id": "elasticsearch.node.id",
    "component": "elasticsearch.component",
    "index_name": "elasticsearch.index.name", "index_id": "elasticsearch.index.id",
    "gc_overhead_seq": "elasticsearch.server.gc.overhead_seq",
    "gc_collection_time_text": "elasticsearch.server.gc.collection_duration.time",
    "gc_observation_time_text": "elasticsearch.server.gc.observation_duration.time",
    "gc_collection_unit": "elasticsearch.server.gc.collection_duration.unit",
    "gc_observation_unit": "elasticsearch.server.gc.observation_duration.unit",
    "gc_young_one": "elasticsearch.server.gc.young.one", "gc_young_two": "elasticsearch.server.gc.young.two",
}
# Their values have been copied below ``elasticsearch`` and ``log``.
COPIED = ("cluster", "node", "level", "component")


def server_documents(lines: DataFrame) -> DataFrame:
    """Whole server events: every decoded field, declared or not, with the normalised ones in place.

    ``document`` maps each dotted path to its values as text, more than one for an array.  Lines are
    kept and dropped as in ``normalize_server_log``; those without any dataset keep their fields as
    they were decoded, with the error ``no dataset``.  All other columns but ``dataset`` are kept.
    """
    carried = [c for c in lines.columns if c not in ("message", "dataset")]
    events = normalize_server_log(lines.withColumn("_text", F.col("message")), keep_report=True)
    events = events.withColumn("_decoded", F.coalesce(document_fields("_text"), F.array().cast(FIELD_LIST)))
    failed = F.col("pipeline_failed")

    def entry(field: str, value: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), F.array(value.cast("string")).alias("texts"))

    traces = F.flatten(F.transform(F.filter("_decoded", lambda f: f["field"] == "error.stack_trace"), lambda f: f["texts"]))
    joined = entry("error.stack_trace", F.when(F.size(traces) > 0, F.array_join(traces, "\n")))
    normalised = [entry(field, F.col(column)) for column, field in DOCUMENT_FIELDS.items()]
    normalised += [entry("@timestamp", iso8601_millis(F.col("event_time")))]
    unread = [entry("message", F.when(F.size("_decoded") == 0, F.col("message"))), entry("error.message", F.lit("no dataset"))]
    placed = F.filter(F.when(failed, F.array(joined, *unread)).otherwise(F.array(joined, *normalised)), lambda f: f["texts"][0].isNotNull())

    names = F.transform(placed, lambda f: f["field"])
    others = F.filter("_decoded", lambda f: (F.size(f["texts"]) > 0) & ~F.array_contains(names, f["field"])
                      & (failed | ~F.substring_index(f["field"], ".", 1).isin(*COPIED)))
    document = F.concat(placed, F.transform(others, lambda f: F.struct(f["field"], f["texts"])))
    return events.select(*carried, "event_time", F.map_from_entries(document).alias("document"))
