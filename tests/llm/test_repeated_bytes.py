import hashlib
import random
from collections import Counter

from logmill.llm.repeated_bytes import remove_repeated_bytes


def brute(pairs, window):
    texts = [(i, (t or "").encode()) for i, t in pairs]
    seen = Counter(t[k : k + window] for _, t in texts for k in range(len(t) - window + 1))
    rows = []
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - window + 1):
            if seen[t[k : k + window]] > 1:
                gone[k : k + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        rows.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(rows)


def made_up_corpus(seed):
    """Random texts made up for the test: shared passages, edited copies, periods and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(5, 60)) for _ in range(4)]
    pairs = [(0, None), (1, ""), (2, "a" * 300), (3, "ab" * 40), (4, text(400)), (4, "x")]
    for i in range(5, 60):
        parts = [text(rng.randint(0, 40)) for _ in range(3)]
        if rng.random() < 0.7:
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        pairs.append((i, " ".join(parts)))
    for i in range(60, 75):
        words = pairs[i - 50][1].split(" ")
        words[rng.randrange(len(words))] = word()
        pairs.append((i, " ".join(words)))
    return pairs


def test_equals_brute_force(texts_df):
    for seed, window in ((1, 40), (2, 25), (3, 200)):
        pairs = made_up_corpus(seed)
        got = sorted(tuple(r) for r in remove_repeated_bytes(texts_df(pairs).repartition(3), window).collect())
        assert got == brute(pairs, window)


def test_empty_table(texts_df):
    assert remove_repeated_bytes(texts_df([])).count() == 0
