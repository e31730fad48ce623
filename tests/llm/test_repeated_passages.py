import hashlib
import random

from logmill.llm.repeated_passages import remove_repeated_passages


def brute(pairs, window):
    seen, rows = set(), []
    for i, text in sorted(pairs, key=lambda p: p[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            passage = tuple(words[k : k + window])
            if passage in seen:
                gone[k : k + window] = [True] * window
            seen.add(passage)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        rows.append((i, len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(rows)


def made_up_corpus(seed):
    """Random texts made up for the test: shared passages, loops, long texts and odd rows."""
    rng = random.Random(seed)
    text = lambda n: rng.choice([" ", "\n", "\t ", "\x0b"]).join(rng.choice(["a", "b c", "é", "dd", "e."]) + str(rng.randint(0, 9)) for _ in range(n))
    passages = [text(rng.randint(10, 50)) for _ in range(4)]
    pairs = [(100, None), (101, ""), (102, "la " * 90), (103, text(900)), (1, "\n \t")]
    for i in range(2, 60):
        parts = [text(rng.randint(0, 30)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        pairs.append((i, " ".join(parts)))
    rng.shuffle(pairs)
    return pairs


def test_equals_brute_force(texts_df):
    for seed, window in ((1, 20), (2, 6)):
        pairs = made_up_corpus(seed)
        got = sorted(tuple(r) for r in remove_repeated_passages(texts_df(pairs).repartition(3), window).collect())
        assert got == brute(pairs, window)


def test_empty_table(texts_df):
    assert remove_repeated_passages(texts_df([])).count() == 0
