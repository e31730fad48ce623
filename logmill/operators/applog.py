"""Assembled application events to time, level, logger, node and text;
severity filtering and rendering as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from logmill.functions.dates import iso8601_millis, parse_iso8601
from logmill.functions.grok import capture_groups, evaluate_once, group
from logmill.operators.access import failure_tags

# [yyyy-MM-ddTHH:MM:SS,mmm] (UTC) or [yyyy-MM-ddTHH:MM:SS.mmm+hh:mm], then [level][logger] and a space.
APP_HEADER = (
    r"(?s)^\[(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:,\d{3}|\.\d{3}[+-]\d{2}:\d{2}))\]"
    r"\[([^\]\n]*)\]\[([^\]\n]*)\] (.*)$"
)
APP_GROUPS = 4
# An optional [node] right after the header.
NODE_PREFIX = r"(?s)^\[([^\]\n]*)\] ?(.*)$"

# Severity order, lowest first.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")


def parse_app_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:MM:SS,mmm`` (UTC) or ``...SS.mmm+hh:mm`` to a UTC instant."""
    return parse_iso8601(F.regexp_replace(text, ",", "."))


def structure_app_log(events: DataFrame, message: str = "message") -> DataFrame:
    """Parse assembled events (see ``assemble_multiline``).

    Adds ``event_time``, ``level``, ``logger``, ``node`` and ``tags``;
    ``message`` becomes the text after the header (and node), continuation
    lines included.  Events whose first line is not a header keep the whole
    text as ``message`` and get ``['_grokparsefailure']``.
    """
    text = F.col(message)
    g_col = capture_groups(text, APP_HEADER, APP_GROUPS)
    staged = evaluate_once(events, {
        "_m": text.rlike(APP_HEADER),
        "_g": g_col,
        "_ts": parse_app_time(group(g_col, 1)),
    })
    rest = group(F.col("_g"), 4)
    has_node = rest.startswith("[") & rest.rlike(NODE_PREFIX)
    ok = F.col("_m") & F.col("_ts").isNotNull()
    others = [c for c in events.columns if c != message]
    return staged.select(
        *others,
        F.when(ok, F.col("_ts")).alias("event_time"),
        F.when(ok, F.trim(group(F.col("_g"), 2))).alias("level"),
        F.when(ok, F.trim(group(F.col("_g"), 3))).alias("logger"),
        F.when(ok & has_node, F.regexp_extract(rest, NODE_PREFIX, 1)).alias("node"),
        F.when(ok & has_node, F.regexp_extract(rest, NODE_PREFIX, 2))
         .when(ok, rest).otherwise(text).alias("message"),
        failure_tags(ok).alias("tags"),
    )


def level_rank(level: Column) -> Column:
    """0..5 for TRACE..FATAL, compared without case or surrounding spaces; null if unknown."""
    norm = F.upper(F.trim(level))
    expr = None
    for rank, name in enumerate(LEVELS):
        expr = F.when(norm == name, F.lit(rank)) if expr is None else expr.when(norm == name, F.lit(rank))
    return expr


def logger_threshold(logger: Column, thresholds: dict[str, str], root: str) -> Column:
    """Minimum level for a logger: the longest configured name equal to it or a dotted prefix of it wins, else ``root``."""
    expr = None
    for name in sorted(thresholds, key=len, reverse=True):
        applies = (logger == name) | logger.startswith(name + ".")
        value = F.lit(thresholds[name])
        expr = F.when(applies, value) if expr is None else expr.when(applies, value)
    return F.lit(root) if expr is None else expr.otherwise(F.lit(root))


def filter_severity(events: DataFrame, thresholds: dict[str, str], root: str = "INFO",
                    level_col: str = "level", logger_col: str = "logger") -> DataFrame:
    """Keep events at or above their logger's threshold; unknown levels are kept.

    Adds ``threshold``, the level that applied.
    """
    with_t = events.withColumn("threshold", logger_threshold(F.col(logger_col), thresholds, root))
    rank = level_rank(F.col(level_col))
    return with_t.filter(rank.isNull() | (rank >= level_rank(F.col("threshold"))))


def format_json_line(event_time: Column, level: Column, logger: Column, node: Column,
                     message: Column) -> Column:
    """One JSON object per event: ``@timestamp`` (UTC, milliseconds, ``Z``),
    ``log.level`` (upper case), ``log.logger``, ``node.name`` (left out when
    null) and ``message``; newlines in values are escaped by the JSON writer."""
    return F.to_json(F.struct(
        iso8601_millis(event_time).alias("@timestamp"),
        F.upper(level).alias("log.level"),
        logger.alias("log.logger"),
        node.alias("node.name"),
        message.alias("message"),
    ), {"ignoreNullFields": "true"})


def format_pattern_line(event_time: Column, level: Column, logger: Column, node: Column,
                        message: Column) -> Column:
    """The pattern layout ``[time][LEVEL][logger] [node] text``, level padded to 5 and logger to 25."""
    ts_text = F.date_format(F.convert_timezone(None, F.lit("UTC"), event_time),
                            "yyyy-MM-dd'T'HH:mm:ss,SSS")
    node_part = F.when(node.isNotNull(), F.concat(F.lit("["), node, F.lit("] "))).otherwise(F.lit(""))
    def pad(c: Column, width: int) -> Column:
        return F.when(F.length(c) >= width, c).otherwise(F.rpad(c, width, " "))

    return F.concat(F.lit("["), ts_text, F.lit("]["), pad(F.upper(level), 5),
                    F.lit("]["), pad(logger, 25), F.lit("] "), node_part, message)
