import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from logmill.llm import whitening as W

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"


def check(spark, rows, components=16):
    """Compare with an eigenvalue solver on the whole matrix and return the result's rows."""
    grid = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v, _ in rows}
    fit = np.array(sorted(set(map(tuple, grid.values()))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = np.array([[int(n * x - s) / n for x, s in zip(row, sums)] for row in fit], dtype=float)
    singular, vectors = np.linalg.svd(centred, full_matrices=False)[1:]
    got = defaultdict(dict)
    for r in W.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(3), components).collect():
        got[r.vec_id][r.component] = r
    assert set(got) == set(grid)
    signs = {}
    for i, x in grid.items():
        own = np.array([int(n * a - s) / n for a, s in zip(x, sums)])
        for k, r in got[i].items():
            assert r.n == n and r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x, sums))
            expected = own @ vectors[k - 1] / (singular[k - 1] / math.sqrt(n))
            if abs(expected) > 1e-3:
                sign = signs.setdefault(k, np.sign(expected * r.whitened))
                assert abs(r.whitened - sign * expected) < 1e-6 * max(1, abs(expected))
            assert abs(r.explained / (singular[k - 1] ** 2 / (singular**2).sum()) - 1) < 1e-6
            assert r.identity_error < 1e-6
    return got


def test_components_equal_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=20) * np.arange(1, 21)).tolist(), 0) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(400)]
    got = check(spark, rows)
    assert {len(v) for v in got.values()} == {16}


def test_badly_scaled_columns(spark):
    rng = np.random.default_rng(2)
    scale = 10.0 ** np.array([4, 4, 3, 1, 0, -1])
    check(spark, [(i, (rng.normal(size=6) * scale).tolist(), 0) for i in range(200)])


def test_dependent_columns_give_fewer_components(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(100):
        a, b = (rng.integers(-500, 500, 2) / 64).tolist()
        rows.append((i, [a, b, a, 0.25, a + b], 0))
    assert {len(v) for v in check(spark, rows).values()} == {2}


def test_odd_vectors_are_left_out(spark):
    good = [(i, [float(i), float(i * i % 7), 1.5], 0) for i in range(20)]
    odd = [(100, None, 0), (101, [1.0, None, 2.0], 0), (102, [float("nan"), 1.0, 2.0], 0), (103, [float("-inf"), 1.0, 2.0], 0), (104, [], 0), (105, [1.0], 0)]
    docs = spark.createDataFrame(good + odd + [(None, [1.0, 2.0, 3.0], 0)], SCHEMA).withColumn("x", F.lit("clash")).withColumn("n", F.lit(1))
    ids = {r.vec_id for r in W.whitened_components(docs).collect()}
    assert ids == {*range(20), None}


def test_without_different_vectors_nothing_is_returned(spark):
    assert W.whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert W.whitened_components(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).count() == 0


def test_sample_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert len(check(spark, rows)) == len(rows)
