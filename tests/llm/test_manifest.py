import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logmill.llm import manifest as M


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_digest(row, *text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, *(text or [row.text])]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of nodes and, for each, its (left, right) siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // 3 * 3
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        at = [i // 3 for i in at]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows, claims):
    """Manifest by building the whole tree at once."""
    sources = defaultdict(list)
    for row, claim in zip(rows, claims):
        sources[row.source].append((row.doc_id is not None, row.doc_id or 0, row_digest(row), claim))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort()
        trees[name] = climb([leaf for *_, leaf, _ in sources[name]])
    root, above = climb([trees[name][0] for name in names])
    for name, upper in zip(names, above):
        subroot, paths = trees[name]
        for (named, doc_id, leaf, claim), path in zip(sources[name], paths):
            folded = claim
            for left, right in path + upper:
                folded = digest(left + folded + right)
            yield (doc_id if named else None, leaf, subroot, root, digest("".join(a + b for a, b in path + upper)), folded, folded == root)


SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


@pytest.mark.parametrize("block_levels, sizes", [(1, (40, 1, 2, 3, 4, 9, 10, 28)), (2, (200, 19)), (7, (100, 5))])
def test_manifest_equals_whole_tree(spark, block_levels, sizes):
    rng = random.Random(block_levels)
    names = [None, "", "é", "web", "Z", "books", "code", "~"]
    rows = [(rng.randrange(10**6), f"text\n{i} é", rng.choice(["en", None]), name, i) for name, n in zip(names, sizes) for i in range(n)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = M.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.lit("other"))
    claim = F.when(F.col("n_chars") % 5 == 0, changed).otherwise(M.row_digest(*map(F.col, M.FIELDS)))
    got = M.dataset_manifest(docs, claim, block_levels).collect()
    rows = docs.collect()
    claims = [row_digest(r) if r.n_chars % 5 else row_digest(r, "other") for r in rows]
    assert Counter(map(tuple, got)) == Counter(expected(rows, claims))
    assert {r.verified for r in got} == {True, False}


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, None, None, None, None), (1, "", "en", "web", 0), (1, "", "en", "web", 0), (2, "x" * 300000, "en", "web", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("clash")).withColumn("position", F.lit(1))
    got = M.dataset_manifest(docs).collect()
    assert Counter(map(tuple, got)) == Counter(expected(docs.collect(), map(row_digest, docs.collect())))
    assert all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert M.dataset_manifest(docs.limit(0)).count() == 0
    assert M.dataset_manifest(docs.limit(1)).first().root == row_digest(docs.first())
