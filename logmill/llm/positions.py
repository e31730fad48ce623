"""Gapless row numbers in a given order, for tables that no single task can sort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.tables import store


def numbered(rows: DataFrame, within: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``position``, from 0 in each group, and ``group_rows``, the size of the group.

    The rows are dealt into ranges, sorted there and stored with their place in the range.
    The number of rows before each range then turns places into positions, so a group may be
    larger than any task.  Nulls come first.  Rows that are equal in all columns of ``order`` are
    numbered in any order.
    """
    keys = [within, *order]
    placed = store(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_place", F.monotonically_increasing_id()), name)
    # The upper bits of the place number the range and the lower 33 the row inside it.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    runs = placed.groupBy(F.col(within).alias("_group"), F.col("_range").alias("_run")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy("_group")
    earlier = F.sum("_rows").over(group.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_group", "_run", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(group).alias("group_rows"))
    same = reduce(lambda a, b: a & b, [F.col(within).eqNullSafe(F.col("_group")), F.col("_range") == F.col("_run")])
    return placed.join(runs, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "group_rows")
