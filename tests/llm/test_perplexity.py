import os
import random

import numpy as np

from logmill.llm.perplexity import ORDER, SYMBOLS, KneserNey, gram_codes, quality_rules, rule_verdicts, text_metrics


def test_probabilities_of_a_context_add_up_to_one():
    rng = random.Random(1)
    # Every symbol follows every context of one history, so that none is left out of the sum.
    text = "".join(rng.choice("abc") for _ in range(3000)).encode()
    grams, counts = np.unique(gram_codes(np.frombuffer(text, dtype=np.uint8)), return_counts=True)
    model = KneserNey(grams, counts)
    sums = {}
    for gram, log in zip(model.grams.tolist(), model.logs.tolist()):
        sums.setdefault(gram // SYMBOLS, []).append(10**log)
    full = [sum(v) for v in sums.values() if len(v) == 3]
    assert len(full) >= 27 and ORDER == 4 and all(0.9 < s <= 1.00001 for s in full)


def brute(text):
    text = text or ""
    words, lines, seen, duplicates = [], text.split("\n"), set(), 0
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + d for k, r in enumerate(runs) if runs.count(r) > 1 for d in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_metrics_equal_brute_force():
    rng = random.Random(2)
    for text in [None, "", "\n", "a a a a", *("".join(rng.choice(["a ", "é", "b", "\n", " ", "#", "a\n", "\x1f", "\x0b"]) for _ in range(rng.randint(1, 80))) for _ in range(200))]:
        assert text_metrics(text) == brute(text)


def test_good_documents_stay(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    rows = rule_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    # The bands are wide: clean texts stay, and the texts far from their language go.
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.7 * len(bad)


def test_odd_rows(texts_df):
    docs = texts_df([(1, None), (2, ""), (3, "x" * 50), (3, "w " * 90000)]).withColumnRenamed("source", "kept")
    assert [r.kept for r in quality_rules(docs).collect()] == [False] * 4
    assert quality_rules(texts_df([])).count() == 0
