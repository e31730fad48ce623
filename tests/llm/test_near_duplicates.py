import random

from logmill.llm.components import connected_components
from logmill.llm.near_duplicates import near_duplicate_groups


def brute(pairs, words, percent):
    sets = []
    for i, text in pairs:
        w = (text or "").encode().lower().split()
        sets.append((i, {tuple(w[k : k + words]) for k in range(max(len(w) - words, 0) + 1)} if w else set()))
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def test_equals_brute_force(texts_df):
    rng = random.Random(5)
    text = lambda n: [rng.choice("ab cd Ef é gh ij kl mn op qr".split()) + str(rng.randint(0, 99)) for _ in range(n)]
    pairs = [(0, None), (1, " \n"), (2, "one"), (3, "One"), (4, "two"), (5, ""), (6, "x " * 40000)]
    for i in range(7, 200):
        if i > 20 and rng.random() < 0.6:
            words = (rng.choice(pairs[7:])[1]).split()
            for _ in range(rng.randint(0, 8)):
                words[rng.randrange(len(words))] = text(1)[0]
            pairs.append((i, rng.choice([" ", "\n"]).join(words)))
        else:
            pairs.append((i, " ".join(text(rng.randint(3, 80)))))
    rng.shuffle(pairs)
    for words in (2, 5):
        got = sorted(tuple(r) for r in near_duplicate_groups(texts_df(pairs).repartition(3), words).collect())
        assert got == brute(pairs, words, 80)


def test_true_pairs_in_a_large_family_just_below_the_limit(texts_df):
    # Made-up texts: variants of one text of 100 words. Most have 8 words changed and share about 74 %
    # with each other; three have 5 changed, so that they share 82 % among them and 77 % with the rest.
    rng = random.Random(8)
    hidden = {150: range(5), 350: range(5, 10), 550: range(10, 15)}
    pairs = []
    for i in range(600):
        places = set(hidden.get(i) or rng.sample(range(15, 100), 8))
        pairs.append((i, " ".join(f"x{i}-{k}" if k in places else f"w{k}" for k in range(100))))
    expected = brute(pairs, 1, 80)
    assert [r[0] for r in expected if r[2] == 150] == [150, 350, 550]
    assert sorted(tuple(r) for r in near_duplicate_groups(texts_df(pairs), 1).collect()) == expected


def test_long_chain(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()}
    assert got == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}


def test_empty_table(texts_df):
    assert near_duplicate_groups(texts_df([])).count() == 0
