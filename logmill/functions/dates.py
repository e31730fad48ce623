"""Time helpers.  Every result is computed on UTC instants and does not
depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# English month abbreviations as written in web and syslog time stamps.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_ALTERNATION = "|".join(MONTHS)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def floor_to_width(ts: Column, width_seconds) -> Column:
    """Start of the ``width_seconds`` bucket holding ``ts``, counted from the epoch."""
    width_col = width_seconds if isinstance(width_seconds, Column) else F.lit(width_seconds)
    width = width_col.cast("long") * F.lit(MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_hour(ts: Column) -> Column:
    return floor_to_width(ts, 3600)


def month_number(abbrev: Column) -> Column:
    """1..12 for an English month abbreviation, else null."""
    expr = None
    for i, name in enumerate(MONTHS, start=1):
        expr = F.when(abbrev == name, F.lit(i)) if expr is None else expr.when(abbrev == name, F.lit(i))
    return expr


def parse_iso8601(text: Column) -> Column:
    """ISO 8601 date-time to a UTC instant; text without an offset is UTC.

    Accepts ``Z``, ``+hh:mm``, ``+hhmm`` and ``+hh`` offsets and any
    fraction of a second, after a dot or a comma.  Anything else gives null.
    """
    t = F.regexp_replace(F.trim(text), r"(?<=:\d{2}),(?=\d)", ".")
    has_zone = t.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
    iso_shape = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?")
    return F.when(iso_shape, F.try_to_timestamp(F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))))


def iso8601_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` of an instant, in UTC."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_date(text: Column, formats: list[str]) -> Column:
    """Instant in the first format that fits, null if none does.

    ``ISO8601`` stands for every form that ``parse_iso8601`` accepts; other formats are patterns of
    local time in UTC.
    """
    tries = [parse_iso8601(text) if f == "ISO8601" else
             F.try_to_timestamp(F.concat(F.trim(text), F.lit(" +0000")), F.lit(f"{f} Z")) for f in formats]
    return F.coalesce(*tries)
