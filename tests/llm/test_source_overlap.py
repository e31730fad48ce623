import random
import unicodedata
from collections import Counter, defaultdict

from logmill.llm.source_overlap import corpus_overlap_by_source, source_overlap


def split_words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return kept.split()


def brute(rows, length):
    rows = [(s, split_words(t)) for s, t in rows if s is not None and t is not None]
    holders, total, shared = defaultdict(set), Counter(), Counter()
    for source, words in rows:
        total[source] += len(words)
        for k in range(len(words) - length + 1):
            holders[tuple(words[k : k + length])].add(source)
    for source, words in rows:
        covered = defaultdict(set)
        for k in range(len(words) - length + 1):
            for other in holders[tuple(words[k : k + length])] - {source}:
                covered[other].update(range(k, k + length))
        for other, places in covered.items():
            shared[source, other] += len(places)
    return {(s, o, total[s], n) for (s, o), n in shared.items()}


def test_equals_brute_force(spark):
    """Random texts made up for the test, with shared passages and odd rows."""
    rng = random.Random(3)
    text = lambda n: rng.choice([" ", ", ", "\n", " - "]).join(rng.choice(["a", "B", "É", "dd", "x1", "ß"]) + str(rng.randint(0, 9)) for _ in range(n))
    passages = [text(rng.randint(4, 30)) for _ in range(6)]
    rows = [(None, passages[0]), ("web", None), ("web", ""), ("Web", passages[0].upper()), ("alone", text(200)), ("", passages[1]), ("loop", "la " * 500), ("web", "La, la! " * 40)]
    for _ in range(150):
        parts = [text(rng.randint(0, 20)) for _ in range(2)] + rng.sample(passages, rng.randint(0, 2))
        rng.shuffle(parts)
        rows.append((rng.choice(["web", "web", "web", "news", "books"]), " ".join(parts)))
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, "source STRING, text STRING").repartition(5)
    for length in (13, 5):
        got = source_overlap(docs, length).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute(rows, length)
    assert source_overlap(docs.limit(0)).count() == 0


def test_sources_of_the_corpus(spark, small_dir):
    rows = [(r.source, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("source", "text").collect()]
    assert {tuple(r) for r in corpus_overlap_by_source(spark, small_dir).collect()} == brute(rows, 13)
