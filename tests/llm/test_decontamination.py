import random

import numpy as np

from logmill.llm.decontamination import LEAST_SCORE, BenchmarkIndex, _words, benchmark_indexes, find_leaks, without_leaks


def test_finds_items_and_leaves_clean_texts(spark, texts_df):
    rng = random.Random(4)
    vocabulary = ["the", "of", "and"] * 30 + ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(800)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(10, 50)).capitalize() + "? " + text(rng.randint(1, 8)) + ".") for i in range(100)]
    pairs, planted = [(0, None), (1, ""), (2, "the of and " * 20000)], set()
    for i in range(3, 200):
        parts = [text(rng.randint(0, 300)), text(rng.randint(0, 300))]
        if i % 2:
            item, body = rng.choice(items)
            parts.insert(1, body.upper() if i % 3 else body)
            planted.add((i, item))
        pairs.append((i, " ".join(parts)))
    docs = texts_df(pairs)
    table = spark.createDataFrame([*items, items[0], (500, None), (501, " "), (None, "x")], "item_id LONG, text STRING")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()} == planted
    clean = without_leaks(docs, table)
    assert clean.schema == docs.schema and {r.doc_id for r in clean.collect()} == {i for i, _ in pairs} - {i for i, _ in planted}
    assert without_leaks(docs, table.limit(0)).count() == len(pairs)


def test_block_bounds_lose_no_item():
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    index = BenchmarkIndex([(i, text(rng.randint(3, 12))) for i in range(90)])
    for _ in range(50):
        terms = np.array([rng.randrange(len(index.terms) + 1) for _ in range(rng.randint(1, 300))])
        scores = {}
        for start in range(0, len(terms), index.half):
            passage = terms[start : start + 2 * index.half]
            for item, (own, score) in enumerate(index.items):
                scores[item] = max(scores.get(item, 0), score[np.isin(own, passage)].sum())
        assert index.retrieve(terms).keys() == {i for i, s in scores.items() if s >= LEAST_SCORE}
    assert len(_words("A-b, É")) == 3


def test_parts_of_a_benchmark_give_the_same_scores(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["the", "of", *map(str, range(60))]) for _ in range(n))
    items = [(i, text(rng.randint(3, 90)) + ". " + text(3)) for i in range(60)]
    table = spark.createDataFrame([*items, (99, " ")], "item_id LONG, text STRING").repartition(3)
    whole, parts = benchmark_indexes(table), benchmark_indexes(table, most=9)
    assert len(whole) == 1 and len(parts) == 7
    for _ in range(40):
        passage = " ".join([text(rng.randint(0, 80)), rng.choice(items)[1], text(rng.randint(0, 80))])
        found = []
        for indexes in (whole, parts):
            rows = sorted(leak for index in indexes for leak in index.leaks(passage))
            found.append([tuple(round(x, 9) for x in r) for r in rows])
        assert found[0] == found[1] and found[0]
