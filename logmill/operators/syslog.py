"""BSD syslog lines to time, host, program, optional pid and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from logmill.functions.dates import MONTH_ALTERNATION, month_number, parse_iso8601
from logmill.functions.extract import Patterns
from logmill.functions.grok import evaluate_once
from logmill.functions.text import strip_trailing_blanks
from logmill.operators.access import failure_tags

# Parts of syslog lines.  HEAD is ``host program[pid]: text``, pid optional.
SYSLOG_PARTS = {
    "MONTH": MONTH_ALTERNATION,
    "DAY": r"0?[1-9]|[12][0-9]|3[01]",
    "TWO": r"\d{2}",
    "INT": r"\d+",
    "WORD": r"[^ ]+",
    "PROGRAM": r"[^\s\[:]+",
    "TEXT": r"[\s\S]*",
    # Mon dd HH:MM:SS, day space- or zero-padded.
    "TIME": r"%{MONTH:month} +%{DAY:day:int} %{TWO:hour:int}:%{TWO:minute:int}:%{TWO:second:int}",
    "HEAD": r"%{WORD:logsource} %{PROGRAM:program}(?:\[%{INT:pid:int}\])?:(?: %{TEXT:message})?",
    "ISO_TIME": r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)",
    "REPEATED": r"last message repeated \d+ times",
}
SYSLOG = Patterns({"syslog": "%{TIME} %{HEAD}"}, SYSLOG_PARTS)
# For lines that the normal pattern refuses, in the order in which they are tried.
SYSLOG_RETRIES = Patterns({
    "iso": "%{ISO_TIME:time} %{HEAD}",
    "repeat": "%{TIME} %{WORD:logsource} %{REPEATED:message}",
    "no_time": r"[ \t]+%{HEAD}",
}, SYSLOG_PARTS)


def header_time(patterns: Patterns, matched: Column, year: int, zone: str) -> Column:
    """Instant of a syslog header, which has no year; null for a day or time that doesn't exist."""
    part = lambda name: patterns.field(matched, name)
    return F.try_make_timestamp(F.lit(year), month_number(part("month")), part("day"), part("hour"), part("minute"),
                                part("second").cast("decimal(16,6)"), F.lit(zone))


def structure_syslog(lines: DataFrame, year: int = 2024, zone: str = "UTC",
                     message: str = "message") -> DataFrame:
    """Parse syslog lines; lines that do not parse keep ``message`` and are tagged.

    Syslog headers carry no year, so ``year`` and ``zone`` place the wall
    time.  Adds ``event_time``, ``logsource``, ``program``, ``pid`` and
    ``tags``; ``message`` becomes the text after ``program[pid]: `` for parsed
    lines (possibly empty, possibly holding another header) and stays the
    raw line otherwise.  Lines are never reordered, even when the clock
    steps back.  Trailing carriage returns and spaces are ignored.
    """
    line = strip_trailing_blanks(F.col(message))
    staged = evaluate_once(lines, {"_m": SYSLOG.match(line)})
    staged = evaluate_once(staged, {"_ts": header_time(SYSLOG, F.col("_m"), year, zone)})
    ok = F.col("_ts").isNotNull()
    others = [c for c in lines.columns if c != message]
    return staged.select(
        *others,
        F.col("_ts").alias("event_time"),
        *(F.when(ok, SYSLOG.field(F.col("_m"), name)).alias(name) for name in ("logsource", "program", "pid")),
        F.when(ok, SYSLOG.field(F.col("_m"), "message")).otherwise(F.col(message)).alias("message"),
        failure_tags(ok).alias("tags"),
    )


def retry_syslog(failures: DataFrame, year: int = 2024, zone: str = "UTC") -> DataFrame:
    """Parse lines that ``structure_syslog`` refused with further patterns.

    Adds ``pattern``, the one that matched, ``event_time``, ``logsource``, ``program`` and ``pid``.  All
    are null, and ``message`` stays as it is, for lines that still don't parse.  Indented lines
    without a time get ``shipped_at``.
    """
    staged = evaluate_once(failures, {"_m": SYSLOG_RETRIES.match(strip_trailing_blanks(F.col("message")))})
    m, field = F.col("_m"), lambda name: SYSLOG_RETRIES.field(F.col("_m"), name)
    time = (F.when(m["pattern"] == "iso", parse_iso8601(field("time")))
            .when(m["pattern"] == "repeat", header_time(SYSLOG_RETRIES, m, year, zone))
            .when(m["pattern"] == "no_time", F.col("shipped_at")))
    staged = evaluate_once(staged, {"_ts": time})
    ok = F.col("_ts").isNotNull()
    others = [c for c in failures.columns if c not in ("message", "event_time", "logsource", "program", "pid", "pattern")]
    return staged.select(
        *others, F.when(ok, m["pattern"]).alias("pattern"), F.col("_ts").alias("event_time"),
        *(F.when(ok, field(name)).alias(name) for name in ("logsource", "program", "pid")),
        F.when(ok, field("message")).otherwise(F.col("message")).alias("message"))


def suppress_repeats(events: DataFrame, keys: list[str], order: list[Column],
                     count_col: str = "repeats") -> DataFrame:
    """Keep the first event of each key and count how many events share it.

    The first event is found with ``min_by`` over a struct of the ordering
    columns: a partial aggregate, so a key with a flood of repeats is
    combined map-side and never gathered into one task.
    """
    order_key = F.struct(*order)
    payload = [c for c in events.columns if c not in keys]
    first = F.min_by(F.struct(*payload), order_key)
    return (events.groupBy(*keys)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias(count_col))
            .select(*keys, "_first.*", count_col))


def suppress_repeats_by_window(events: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """First event per key by ``row_number`` (for small inputs and tests)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return events.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
