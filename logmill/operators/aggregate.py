"""Dashboard aggregations: metrics, top terms, nested terms, time histograms
and geohash grids.

Buckets follow the dashboard rules: null keys form no bucket, ties in the
metric break by key ascending (binary, i.e. code-point order) and results
are exact.  Every top-k is a partial aggregate, a shuffle of the partial
results and a bounded ``TakeOrderedAndProject`` or ``WindowGroupLimit``;
no group of rows is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logmill.functions.dates import floor_to_width, utc_date
from logmill.functions.geohash import geohash

# Widths tried by the automatic histogram, smallest first (seconds).
AUTO_WIDTHS = (1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200,
               86400, 7 * 86400, 30 * 86400, 365 * 86400)
# The automatic histogram aims at no more than this many buckets.
AUTO_TARGET_BUCKETS = 50


def metric_count() -> Column:
    return F.count(F.lit(1))


def metric_sum(col: str) -> Column:
    """Sum of a field, 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0))


def metric_cardinality(col: str, approximate: bool = False, rsd: float = 0.01) -> Column:
    """Distinct non-null values, exact by default or HyperLogLog++ on request."""
    return F.approx_count_distinct(col, rsd) if approximate else F.count_distinct(col)


def top_terms(df: DataFrame, key: str, metrics: dict[str, Column], order_by: str,
              size: int, rank_col: str | None = "rank", key_alias: str | None = None) -> DataFrame:
    """The ``size`` keys with the highest ``order_by`` metric.

    One row per kept key with its metrics and, if ``rank_col`` is given, its
    1-based rank.
    """
    name = key_alias or key
    agg = (df.filter(F.col(key).isNotNull())
           .groupBy(F.col(key).alias(name))
           .agg(*[expr.alias(m) for m, expr in metrics.items()]))
    top = agg.orderBy(F.desc(order_by), F.asc(name)).limit(size)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(
            Window.orderBy(F.desc(order_by), F.asc(name))).cast("int"))
    return top


def nested_terms(df: DataFrame, parent: str, child: str, parent_size: int, child_size: int,
                 parent_alias: str | None = None, child_alias: str | None = None,
                 parent_metric: str = "parent_hits", child_metric: str = "hits") -> DataFrame:
    """Top ``child_size`` children inside each of the top ``parent_size`` parents by hits.

    A parent's total counts all its rows, including those whose child is
    null or outside its top children.  One pair aggregate feeds both the
    parent totals and the child ranking (its shuffle is reused), and the
    winning parents are a table of at most ``parent_size`` rows, so they
    are broadcast.
    """
    p_name = parent_alias or parent
    c_name = child_alias or child
    pairs = (df.filter(F.col(parent).isNotNull())
             .groupBy(F.col(parent).alias(p_name), F.col(child).alias(c_name))
             .agg(metric_count().alias(child_metric)))
    parents = (pairs.groupBy(p_name).agg(F.sum(child_metric).alias(parent_metric))
               .orderBy(F.desc(parent_metric), F.asc(p_name)).limit(parent_size))
    # Null children sort last, so they never take a place among the top ones.
    order = Window.partitionBy(p_name).orderBy(
        F.col(c_name).isNull(), F.desc(child_metric), F.asc(c_name))
    ranked = (pairs.join(F.broadcast(parents), p_name)
              .withColumn("_rn", F.row_number().over(order)))
    return (ranked.filter((F.col("_rn") <= child_size) & F.col(c_name).isNotNull())
            .select(p_name, F.col(parent_metric).cast("long"), c_name,
                    F.col(child_metric).cast("long")))


def terms_over_time(df: DataFrame, bucket: Column, key: str, size: int,
                    bucket_alias: str = "bucket", metric: str = "hits") -> DataFrame:
    """Top ``size`` keys by hits within each time bucket."""
    counts = (df.filter(F.col(key).isNotNull())
              .groupBy(bucket.alias(bucket_alias), F.col(key))
              .agg(metric_count().alias(metric)))
    w = Window.partitionBy(bucket_alias).orderBy(F.desc(metric), F.asc(key))
    return (counts.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= size).drop("_rn"))


def date_histogram(df: DataFrame, ts: str, width_seconds: int, metrics: dict[str, Column],
                   bucket_alias: str = "bucket") -> DataFrame:
    """Metrics per fixed-width UTC bucket ``[k*w, (k+1)*w)``; empty buckets are absent."""
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(floor_to_width(F.col(ts), width_seconds).alias(bucket_alias))
            .agg(*[expr.alias(m) for m, expr in metrics.items()]))


def daily_histogram(df: DataFrame, ts: str, metrics: dict[str, Column],
                    bucket_alias: str = "bucket") -> DataFrame:
    """Metrics per UTC calendar day, as a ``date`` bucket."""
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(utc_date(F.col(ts)).alias(bucket_alias))
            .agg(*[expr.alias(m) for m, expr in metrics.items()]))


def auto_width(range_seconds: float) -> int:
    """Smallest width with ``range / width <= 50``."""
    for width in AUTO_WIDTHS:
        if range_seconds / width <= AUTO_TARGET_BUCKETS:
            return width
    return AUTO_WIDTHS[-1]


def time_span_seconds(df: DataFrame, ts: str) -> float | None:
    """Latest minus earliest value of ``ts`` in seconds (one aggregate job)."""
    micros = F.unix_micros(F.col(ts))
    row = df.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return (row["hi"] - row["lo"]) / 1_000_000


def auto_histogram(df: DataFrame, ts: str, metrics: dict[str, Column],
                   bounds: tuple | None = None, bucket_alias: str = "bucket") -> DataFrame:
    """Date histogram with the width chosen from the time range.

    The range comes from ``bounds`` (the dashboard's time range) when given,
    else from one min/max aggregate over the data.  Adds ``width_seconds``.
    """
    if bounds is not None:
        span = (bounds[1] - bounds[0]).total_seconds()
    else:
        span = time_span_seconds(df, ts)
    width = auto_width(span or 0.0)
    return (date_histogram(df, ts, width, metrics, bucket_alias)
            .withColumn("width_seconds", F.lit(width).cast("long")))


def auto_histogram_of_sums(df: DataFrame, ts: str, value: str, out: str,
                           bucket_alias: str = "bucket") -> DataFrame:
    """Automatic-width histogram of ``sum(value)`` (0 when all values are null), reading the input once.

    Every width is a whole number of seconds and buckets start at the epoch,
    so the events are first summed per second — a partial aggregate that
    shrinks the data to at most one row per second of the covered period —
    and that table is checkpointed to the shared checkpoint folder.  The
    time range and the final buckets are then computed from the small
    table instead of scanning the input twice.
    """
    seconds = F.floor(F.unix_micros(F.col(ts)) / F.lit(1_000_000))
    per_second = (df.filter(F.col(ts).isNotNull())
                  .groupBy(seconds.alias("_s"))
                  .agg(F.sum(value).alias("_v"),
                       F.min(F.unix_micros(F.col(ts))).alias("_lo"),
                       F.max(F.unix_micros(F.col(ts))).alias("_hi"))
                  .checkpoint(eager=True))
    row = per_second.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
    span = 0.0 if row is None or row["lo"] is None else (row["hi"] - row["lo"]) / 1_000_000
    width = auto_width(span)
    start = F.col("_s") - F.pmod(F.col("_s"), F.lit(width))
    return (per_second.groupBy(F.timestamp_seconds(start).alias(bucket_alias))
            .agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias(out))
            .select(bucket_alias, F.lit(width).cast("long").alias("width_seconds"), out))


def dense_histogram(spark: SparkSession, df: DataFrame, ts: str, width_seconds: int,
                    metrics: dict[str, Column], zero: dict[str, Column],
                    bucket_alias: str = "bucket") -> DataFrame:
    """Fixed-width histogram with empty buckets filled in between the first and last.

    The sparse histogram is aggregated once (partial aggregation, one row per
    bucket holding events).  Each of its rows then expands into itself plus
    the empty buckets up to the next one, found with ``lead`` over the
    bucket number.  That window sees only the aggregated buckets — at most
    one row per bucket of the covered period — never the events, and
    nothing returns to the driver.
    """
    width_us = width_seconds * 1_000_000
    sparse = (df.filter(F.col(ts).isNotNull())
              .groupBy(F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).alias("_k"))
              .agg(*[expr.alias(m) for m, expr in metrics.items()]))
    nxt = F.lead("_k").over(Window.orderBy("_k"))
    expanded = (sparse.withColumn("_next", nxt)
                .withColumn("_b", F.explode(F.sequence(
                    F.col("_k"), F.coalesce(F.col("_next") - 1, F.col("_k"))))))
    return expanded.select(
        F.timestamp_micros(F.col("_b") * F.lit(width_us)).alias(bucket_alias),
        *[F.when(F.col("_b") == F.col("_k"), F.coalesce(F.col(m), zero[m])).otherwise(zero[m]).alias(m)
          for m in metrics])


def geohash_grid(df: DataFrame, precision: int, lat: str = "lat", lon: str = "lon",
                 metric: str = "hits") -> DataFrame:
    """Events per geohash cell.

    Points are counted per distinct (lat, lon) first — a partial aggregate
    over few distinct points — so the geohash is computed once per point,
    not once per event, and then summed per cell.
    """
    points = (df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
              .groupBy(lat, lon).agg(metric_count().alias("_n")))
    return (points.groupBy(geohash(F.col(lat), F.col(lon), precision).alias("geohash"))
            .agg(F.sum("_n").cast("long").alias(metric)))
