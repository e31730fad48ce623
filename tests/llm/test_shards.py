import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmill.llm import shards as S


def best_capacity(sizes, shards):
    """Smallest possible largest shard, by trying all cuts."""
    ends = [0, *itertools.accumulate(sizes)]
    return min(max(b - a for a, b in zip((0, *cuts), (*cuts, ends[-1])))
               for cuts in itertools.combinations_with_replacement(ends, shards - 1))


@pytest.mark.parametrize("stretches", [2, 5, 8192])
def test_capacity_is_the_smallest_possible(spark, monkeypatch, stretches):
    monkeypatch.setattr(S, "STRETCHES", stretches)
    rng = random.Random(stretches)
    for sizes in ([rng.randint(1, 40) for _ in range(18)], [1] * 12, [500, *[3] * 14], [7], [5, 100, 5]):
        ends = list(itertools.accumulate(sizes))
        groups = spark.createDataFrame(list(enumerate(ends)), "key LONG, end LONG")
        summary = S._Summary(groups, ends[-1])
        capacity = summary.smallest_capacity(4)
        assert capacity == best_capacity(sizes, 4)
        cuts = [0, *(summary.ends[i] for i in S.even_cuts(np.array(summary.ends), 4, capacity))]
        assert cuts[-1] == ends[-1] and max(b - a for a, b in zip(cuts, cuts[1:])) <= capacity


def test_even_cuts_leave_no_shard_short():
    ends = np.concatenate(([0], np.cumsum([3] * 30 + [100] + [3] * 30)))
    cuts = [0, *ends[S.even_cuts(ends, 8, 100)]]
    sizes = np.diff(cuts)
    assert sizes.max() == 100 and sorted(sizes)[0] >= 21


def test_group_ends_add_up_all_sizes(spark):
    rows = [((i % 50) * 0x9E3779B97F4A7C15 % 2**64 - 2**63, i) for i in range(1, 300)]
    sizes = defaultdict(int)
    for key, size in rows:
        sizes[key] += size
    keys = sorted(sizes)
    expected = dict(zip(keys, itertools.accumulate(sizes[k] for k in keys)))
    assert {r.key: r.end for r in S.group_ends(spark.createDataFrame(rows, "key LONG, size LONG")).collect()} == expected


def test_odd_rows_all_get_a_place(texts_df):
    copies = [(i, "the same text " * 5) for i in range(100, 140)]
    odd = [(None, None), (None, None), (1, None), (2, ""), (3, "x" * 5000), (4, "é"), (4, "é")]
    docs = texts_df([*copies, *odd, *((i, f"text {i}") for i in range(200, 300))]).withColumn("shard", F.lit("clash"))
    rows = S.assign_shards(docs, 3).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id and 100 <= r.doc_id < 140}) == 1
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id in (None, 1, 2)} == {(1, 0)}
    assert S.assign_shards(texts_df([]), 3).count() == 0


def test_written_shards_hold_every_row_once(spark, medium_dir, tmp_path):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    S.write_shards(docs, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.drop("shard").exceptAll(docs).count() == 0 and back.count() == docs.count()
    stats = back.groupBy("shard").agg(F.sum(S.text_size(F.col("text"))).alias("b")).collect()
    largest_group = docs.groupBy("text").agg(F.sum(S.text_size(F.col("text"))).alias("b")).agg(F.max("b")).first()[0]
    sizes = [r.b for r in stats]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * largest_group
    assert back.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_document_shards_match_python(spark, small_dir):
    import zlib
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = S.document_shards(spark, small_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in docs.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
