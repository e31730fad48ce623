"""Row filters used by dashboards and pipelines."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from logmill.functions.dates import utc_date


def as_utc(moment: dt.datetime) -> dt.datetime:
    """Naive datetimes are taken as UTC, never as the machine's local time."""
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment


def drop_events(df: DataFrame, condition: Column) -> DataFrame:
    """Discard rows meeting ``condition``; a null condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def match_value(col: str, value) -> Column:
    """Phrase match on a number or exact string: null-safe equality."""
    return F.col(col).eqNullSafe(F.lit(value))


@dataclass(frozen=True)
class FieldFilter:
    """One dashboard filter: ``field`` matches ``value``, optionally negated or disabled."""
    field: str
    value: object
    negate: bool = False
    disabled: bool = False

    def condition(self) -> Column:
        cond = match_value(self.field, self.value)
        return ~cond if self.negate else cond


def apply_filters(df: DataFrame, filters: list[FieldFilter] | tuple = ()) -> DataFrame:
    """AND of the enabled filters; the empty list matches everything.

    Negation is null-safe, so rows lacking the field are kept by a negated
    filter (plain ``!=`` would lose them).
    """
    for f in filters:
        if not f.disabled:
            df = df.filter(f.condition())
    return df


def time_range(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime,
               date_col: str | None = None) -> DataFrame:
    """Rows with ``start <= ts <= end`` (both ends included).

    When the table is partitioned by a UTC date column, pass it as
    ``date_col``: the same bound on it lets Spark skip whole partitions.
    """
    start, end = as_utc(start), as_utc(end)
    out = df.filter(F.col(ts).between(F.lit(start), F.lit(end)))
    if date_col:
        out = out.filter(F.col(date_col).between(
            utc_date(F.lit(start)), utc_date(F.lit(end))))
    return out
