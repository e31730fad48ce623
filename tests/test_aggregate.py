import datetime as dt
import random

from pyspark.sql import functions as F

from logmill.functions.geohash import BASE32, geohash
from logmill.operators.aggregate import (auto_width, dense_histogram, geohash_grid, metric_count,
                                         metric_sum, nested_terms, top_terms)
from logmill.operators.filters import FieldFilter, apply_filters, time_range

UTC = dt.timezone.utc


def brute_geohash(lat, lon, precision):
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * precision):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
    return "".join(BASE32[int("".join(map(str, bits[j:j + 5])), 2)] for j in range(0, len(bits), 5))


def test_geohash_matches_bisection(spark):
    rnd = random.Random(7)
    pts = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (45.0, 90.0), (-0.0, 22.5)]
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lat DOUBLE, lon DOUBLE")
    for p in (1, 2, 5, 12):
        got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"), p)).collect()]
        assert got == [brute_geohash(a, b, p) for a, b in pts]
    assert brute_geohash(90.0, 180.0, 2) == "zz"


def test_geohash_grid_counts(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0001, 1.0), (None, 2.0), (-45.0, -45.0)],
                               "lat DOUBLE, lon DOUBLE")
    got = {r["geohash"]: r["hits"] for r in geohash_grid(df, 2).collect()}
    assert got == {brute_geohash(1.0, 1.0, 2): 3, brute_geohash(-45.0, -45.0, 2): 1}


def test_top_terms_ties_nulls_and_rank(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [("B",)] * 3 + [(None,)] * 9 + [("c",)]
    df = spark.createDataFrame(rows, "k STRING")
    got = [(r["k"], r["hits"], r["rank"]) for r in
           top_terms(df, "k", {"hits": metric_count()}, "hits", 3).orderBy("rank").collect()]
    assert got == [("B", 3, 1), ("a", 3, 2), ("b", 3, 3)]


def test_nested_terms_parent_totals_include_everything(spark):
    rows = ([("x", "d1")] * 5 + [("x", "d2")] * 4 + [("x", None)] * 10 + [("y", "d1")] * 20
            + [("z", "d9")] * 2 + [(None, "d1")] * 50)
    df = spark.createDataFrame(rows, "p STRING, c STRING")
    got = sorted(tuple(r) for r in nested_terms(df, "p", "c", 2, 1, parent_metric="ph").collect())
    assert got == [("x", 19, "d1", 5), ("y", 20, "d1", 20)]


def test_auto_width():
    assert auto_width(15 * 86400) == 43200
    assert auto_width(50) == 1 and auto_width(51) == 5
    assert auto_width(400 * 365 * 86400) == 365 * 86400


def test_dense_histogram_fills_gaps(spark):
    ts = [dt.datetime(2024, 3, 1, 0, 10, tzinfo=UTC), dt.datetime(2024, 3, 1, 6, 59, tzinfo=UTC)]
    df = spark.createDataFrame([(t, 5) for t in ts] + [(ts[0], None)], "t TIMESTAMP, b BIGINT")
    got = [tuple(r) for r in dense_histogram(spark, df, "t", 7200, {"hits": metric_count(), "bytes": metric_sum("b")},
                                             {"hits": F.lit(0), "bytes": F.lit(0)}).orderBy("bucket").collect()]
    assert [g[1:] for g in got] == [(2, 5), (0, 0), (0, 0), (1, 5)]
    assert got[0][0] == dt.datetime(2024, 3, 1, 0, 0)


def test_negated_filter_keeps_missing_field(spark):
    df = spark.createDataFrame([(200,), (404,), (None,)], "response INT")
    got = sorted(r[0] for r in apply_filters(df, [FieldFilter("response", 200, negate=True)]).collect()
                 if r[0] is not None)
    assert got == [404]
    assert apply_filters(df, [FieldFilter("response", 200, negate=True)]).count() == 2
    assert apply_filters(df, [FieldFilter("response", 200, disabled=True)]).count() == 3


def test_time_range_both_ends(spark):
    a = dt.datetime(2024, 3, 10, tzinfo=UTC)
    b = dt.datetime(2024, 3, 16, 23, 59, 59, 999999, tzinfo=UTC)
    rows = [(a,), (b,), (a - dt.timedelta(microseconds=1),), (b + dt.timedelta(microseconds=1),)]
    df = spark.createDataFrame(rows, "t TIMESTAMP")
    assert time_range(df, "t", a, b).count() == 2
    assert time_range(df, "t", a.replace(tzinfo=None), b.replace(tzinfo=None)).count() == 2
