"""Pattern extraction: capture groups of a regex as columns, in one pass.

``regexp_extract`` runs the whole regex once per extracted group.  Here the
match is rewritten once with ``regexp_replace`` into the groups joined by a
NUL separator and split, so a line with ten fields costs one match instead
of ten.  Rows whose captured text itself holds a NUL fall back to one
``regexp_extract`` per group, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SEP = "\u0000"


def capture_groups(text: Column, pattern: str, n_groups: int) -> Column:
    """Array of capture groups 1..n of ``pattern`` (``''`` for a group that took no part).

    The caller must check that ``pattern`` matches (``rlike``); for text that
    does not match, the content of the array is meaningless.  ``pattern``
    must match the whole text (anchored with ``^`` and ``$``).
    """
    replacement = SEP.join(f"${i}" for i in range(1, n_groups + 1))
    parts = F.split(F.regexp_replace(text, pattern, replacement), SEP)
    exact = F.array(*[F.regexp_extract(text, pattern, i) for i in range(1, n_groups + 1)])
    return F.when(F.size(parts) == n_groups, parts).otherwise(exact)


def group(groups: Column, i: int) -> Column:
    """Group ``i`` (1-based) of a ``capture_groups`` array."""
    return F.element_at(groups, i)


def evaluate_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Append computed columns that are evaluated exactly once per row.

    Catalyst pushes filters below projections by copying the projected
    expression into the predicate, so a filter on a parsed field would
    re-run the parser for every predicate that mentions it.  Producing the
    columns from a one-row ``inline`` generator makes them plain values to
    every operator above, while staying inside whole-stage code generation.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))
