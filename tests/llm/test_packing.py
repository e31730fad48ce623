import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from logmill.llm.packing import TOKENIZER, best_bounds, pack_sequences
from logmill.llm.token_totals import TOKENIZERS, token_count


def padding(counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in counts.items())


def test_bounds_are_the_best_ones():
    rng = random.Random(1)
    for _ in range(30):
        counts = {rng.randint(1, 40): rng.randint(1, 50) for _ in range(rng.randint(1, 10))}
        for buckets in (1, 2, 4):
            bounds = best_bounds(counts, buckets)
            others = [c for k in range(1, buckets + 1) for c in combinations(sorted(counts), min(k, len(counts))) if c[-1] == max(counts)]
            assert len(bounds) <= buckets and padding(counts, bounds) == min(padding(counts, c) for c in others)


def test_every_token_is_in_one_batch(texts_df):
    rng = random.Random(2)
    pairs = [(0, None), (1, ""), (2, " \n"), (3, "w " * 1000), (3, "a b")] + [(i, "é " * rng.randint(1, 90)) for i in range(4, 200)]
    words = F.regexp_count("text", F.lit(r"\S+"))
    rows = pack_sequences(texts_df(pairs), longest=64, buckets=4, batch_tokens=256, tokens=words).collect()
    covered, batches = defaultdict(int), defaultdict(int)
    for r in rows:
        covered[r.doc_id] += r.n_tokens
        batches[r.padded_to, r.part, r.batch] += r.padded_to
        assert r.n_tokens <= r.padded_to
    assert dict(covered) == {i: len(t.split()) + 2 * (i == 3) for i, t in pairs if (t or "").split() and t != "a b"}
    assert max(batches.values()) <= 256 and len({r.padded_to for r in rows}) <= 4
    assert pack_sequences(texts_df([(1, None)])).count() == 0


def test_tokens_are_those_of_the_tokenizer(texts_df):
    docs = texts_df([(1, "Unbelievable, isn't it? " * 300), (2, "x"), (3, ""), (4, None)])
    totals = {r.doc_id: r.n for r in docs.select("doc_id", token_count(docs.text, TOKENIZERS[TOKENIZER]).alias("n")).collect()}
    packed = {r.doc_id: r.n for r in pack_sequences(docs).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert packed == {i: n for i, n in totals.items() if n} and totals[1] > 4 * 300
