"""Near duplicates from an LSH forest: regions of alike MinHash signatures, compared in full.

1. Every document becomes a set of word shingles and a signature of ``TREES * BASE_DEPTH``
   minimum hashes.  Documents with equal sets fall together at once, so copies cost nothing
   further on.
2. The forest holds every distinct signature once for each tree, each time turned to start
   with other hashes.  Signatures that agree in the first ``BASE_DEPTH`` hashes form a region,
   and all members of a region are compared with each other.
3. Regions with more than ``CROWD`` members are compared on the full shingle sets at once.  Large
   ones are dealt into blocks, and every two blocks meet in a task of their own.
4. In the other regions, members whose sizes and sketches are alike enough are candidates, and
   are confirmed on the texts.  Two passes take two partners of each document in other groups.
   A last pass takes all that still lie in different groups, so that copies need few links.
5. Groups are the connected components of the confirmed links.

Two sets with a similarity of 0.8 share a region of at least one tree with a chance of 0.99999.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.components import connected_components
from logmill.llm.hashing import BYTE_VALUES, LOWER, RunHashes, mix, word_bounds
from logmill.llm.tables import read_corpus, store

TREES = 16
BASE_DEPTH = 3
#: Members from which on a region is compared on the full shingle sets.
CROWD = 32
#: Members of one block of a crowded region.
BLOCK = 512
HASHES = TREES * BASE_DEPTH
#: Bins of the finer sketch, with one byte of the smallest hash in each.
BINS = 256
#: Standard deviations by which a sketch may fall short of the wanted similarity.
MARGIN = 4.5

_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, 1001 + HASHES, dtype=np.uint64)) | np.uint64(1)

SET_SCHEMA = "doc_id LONG, n_shingles LONG, set_a LONG, set_b LONG, signature BINARY, bins BINARY"


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` lower-cased words; shorter texts are one run."""
    data = LOWER[np.frombuffer(text, dtype=np.uint8)]
    begin, end = word_bounds(data)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64)
    hashes = RunHashes(RunHashes(BYTE_VALUES[data]).runs(begin, end) | np.uint64(1))
    return np.unique(hashes.windows(min(words, len(begin))))


def _signature(shingles: np.ndarray) -> np.ndarray:
    return np.array([((shingles ^ s) * f).min() for s, f in zip(_SALTS, _FACTORS)], dtype=np.uint64) >> np.uint64(32)


def _bins(shingles: np.ndarray) -> np.ndarray:
    """A byte from 1 to 255 of the smallest hash in each equal part of the hash space; 0 where there is none."""
    part, at = np.unique(shingles >> np.uint64(56), return_index=True)
    out = np.zeros(BINS, dtype=np.uint8)
    out[part.astype(np.int64)] = shingles[at] % np.uint64(255) + np.uint64(1)
    return out


def _similarity(a: np.ndarray, b: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of the rows of two sketches, and whether ``percent`` is still possible.

    ``shingles`` is the size of both sets together.
    """
    used = np.maximum(((a | b) != 0).sum(axis=1), 1)
    share = ((a == b) & (a != 0)).sum(axis=1) / used
    wanted = percent / 100
    spread = wanted * (1 - wanted) / used
    if a.shape[1] == BINS:
        # Bins draw shingles of the union without putting them back, so a small set is known nearly in full.
        spread *= np.clip(1 - (used - 1) * (1 + wanted) / shingles, 0.05, 1)
    return share, share >= wanted - MARGIN * np.sqrt(spread)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, 128-bit identity and signature of each document's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signatures, bins = [], [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                shingles = shingle_hashes(text.as_py() or b"", words)
                sizes.append(len(shingles))
                ids.append((int(mix(shingles).sum().astype(np.int64)), int((shingles * shingles).sum().astype(np.int64))))
                signatures.append(_signature(shingles).astype(">u4").tobytes() if len(shingles) else None)
                bins.append(_bins(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array([a for a, _ in ids], pa.int64()), "set_b": pa.array([b for _, b in ids], pa.int64()),
                "signature": pa.array(signatures, pa.binary()), "bins": pa.array(bins, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SET_SCHEMA)


def _candidates(percent: int, few: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds members of the same region, of at most ``CROWD``, whose sizes and sketches are alike.

    Pairs that are in one group already are left out.  With ``few``, each member gets its most
    similar neighbour and the first member of its region (``tree`` is set there) only.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            column = lambda name, width: np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint8).reshape(-1, width)
            members = (column("path", 1 + 4 * BASE_DEPTH), column("sketch", len(batch.column("sketch")[0].as_py())),
                       *(batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "group", "n_shingles")))
            start = len(held[2]) if held else 0
            if held:
                members = tuple(np.concatenate(both) for both in zip(held, members))
            region, sketch, ids, groups, sizes = members
            new_region = np.concatenate(([True], (region[1:] != region[:-1]).any(axis=1)))
            number = np.cumsum(new_region)
            first = np.flatnonzero(new_region)[number - 1]
            rows = np.arange(len(ids))
            found = [(rows[:0], rows[:0])]
            for step in range(1, CROWD):
                rows = rows[rows >= step]
                rows = rows[number[rows] == number[rows - step]]
                if not len(rows):
                    break
                found.append((rows - step, rows))
            a, b = (np.concatenate(x) for x in zip(*found))
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            new = (b >= start) & (groups[a] != groups[b]) & (100 * small >= percent * large)
            a, b = a[new], b[new]
            share, alike = np.zeros(len(a)), np.zeros(len(a), dtype=bool)
            for k in range(0, len(a), 20000):
                share[k : k + 20000], alike[k : k + 20000] = _similarity(
                    sketch[a[k : k + 20000]], sketch[b[k : k + 20000]], (sizes[a] + sizes[b])[k : k + 20000], percent)
            a, b, share = a[alike], b[alike], share[alike]
            if few:
                a, b, share = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((share, share))
                order = np.lexsort((ids[b], -share, a))
                best = order[np.concatenate(([True], np.diff(a[order]) > 0))[: len(order)]]
                keep = np.union1d(best, np.flatnonzero(first[a] == b))
                a, b, share = a[keep], b[keep], share[keep]
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids[a]), "other": pa.array(ids[b]), "share": pa.array(share),
                "tree": pa.array(region[a, 0].astype(np.int32), mask=first[a] != b)})
            # The next batch may go on with the last region.
            held = tuple(x[first[-1] :] for x in members)

    return find


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def shingles(text: str) -> set:
        found = text.encode().lower().split()
        return set(zip(*(found[k:] for k in range(min(words, len(found))))))

    @F.pandas_udf("boolean")
    def similar(left, right):
        import pandas as pd
        out = []
        for x, y in zip(left, right):
            a, b = shingles(x), shingles(y)
            common = len(a & b)
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    a, b = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.select("a", "b").join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b")


#: One byte of each hash of the signature: enough to tell which sets have a partner at all.
COARSE = f"aggregate(sequence(1, {HASHES}), X'', (s, k) -> concat(s, substring(signature, 4 * k, 1)))"


def _paths(trees: str) -> str:
    """For each of the trees, its number and the hashes that make a region there."""
    width = 4 * BASE_DEPTH
    return f"transform({trees}, t -> concat(unhex(lpad(hex(t), 2, '0')), substring(signature, t * {width} + 1, {width})))"


def _neighbours(sets: DataFrame, percent: int, few: bool, sketch: str = "bins") -> DataFrame:
    """Candidates among distinct sets that are in different groups so far, outside of crowded regions."""
    trees = f"filter(sequence(0, {TREES - 1}), t -> (crowded & shiftleft(1, t)) = 0)"
    forest = sets.select("id", "group", "n_shingles", F.expr(sketch).alias("sketch"), F.explode(F.expr(_paths(trees))).alias("path"))
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (forest.repartition(parts, "path").sortWithinPartitions("path", "id")
            .mapInArrow(_candidates(percent, few), "id LONG, other LONG, share DOUBLE, tree INT"))


def _crowds(sets: DataFrame) -> DataFrame:
    """(id, path, blocks) of the members of all regions with more than ``CROWD`` distinct sets."""
    forest = sets.select("id", F.explode(F.expr(_paths(f"sequence(0, {TREES - 1})"))).alias("path"))
    large = forest.groupBy("path").count().where(F.col("count") > CROWD)
    return forest.join(large.select("path", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "path")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = counts > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(column, (start, start + 4096)))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[row[here], column[here] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    np.fill_diagonal(common, [len(x) for x in sets])
    return common


def _crowd_links(crowds: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) links that join all members of crowded regions whose full shingle sets are similar enough."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes((text.as_py() or "").encode(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "shingles": pa.array(found, pa.binary())})

    def link(members: pa.Table) -> pa.Table:
        ids = members.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, held = ids[order], members.column("shingles").to_pylist()
        sets = [np.frombuffer(held[k], dtype=np.uint64) for k in order]
        common, sizes = common_shingles(sets), np.array([len(x) for x in sets])
        similar = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
        # Every member takes the lowest number among those similar to it, until all of a group have the same.
        lowest, before = np.arange(len(ids)), None
        while before is None or (lowest != before).any():
            before = lowest
            lowest = np.minimum(lowest, np.where(similar, lowest, len(ids)).min(axis=1, initial=len(ids)))
            lowest = lowest[lowest]
        linked = ids != ids[lowest]
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[lowest][linked], pa.int64())})

    # Each member goes to the tasks in which its block meets another one; a single block meets itself.
    crowds = crowds.withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    meetings = F.expr("""if(blocks = 1, array(struct(0L AS low, 0L AS high)), transform(
        filter(sequence(0L, blocks - 1L), k -> k <> block), k -> struct(least(k, block) AS low, greatest(k, block) AS high)))""")
    dealt = crowds.select("id", "path", F.explode(meetings).alias("meeting"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(crowds.select("id").distinct(), "id", "left_semi")
    sets = store(texts.mapInArrow(shingles, "id LONG, shingles BINARY").where("length(shingles) > 0"), "crowded-sets")
    return store(dealt.join(sets, "id").groupBy("path", "meeting").applyInArrow(link, "a LONG, b LONG").distinct(), "crowd-links")


def _two_partners(pairs: DataFrame) -> DataFrame:
    """For each set the most similar neighbour, and the first of its region in the first tree that has one."""
    partners = pairs.groupBy("id").agg(
        F.max(F.struct("share", (-F.col("other")).alias("minus_other"))).alias("best"),
        F.min(F.when(F.col("tree").isNotNull(), F.struct("tree", "other"))).alias("first"))
    return partners.select("id", F.explode(F.array(-F.col("best.minus_other"), F.col("first.other"))).alias("other")).where("other IS NOT NULL")


def _links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The (id, other) pairs that the full texts confirm, as (a, b)."""
    pairs = store(pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct(), "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = store(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
                  .join(involved, "doc_id", "left_semi"), "candidate-texts")
    return store(_confirmed(pairs, texts, words, percent), "confirmed")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of their word shingles.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Letters A-Z count as a-z.
    Documents are linked when at least ``percent`` of the distinct shingles of both are
    common.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` for each row.  Null, empty and blank texts are linked with
    nothing.  Rows that share a ``doc_id`` count as one document with several texts.
    """
    sets = store(shingle_sets(docs, words), "shingle-sets")
    distinct = store(sets.where("n_shingles > 0").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"),
                          F.min("bins").alias("bins")), "distinct-sets")
    crowds = store(_crowds(distinct), "crowds")
    trees = crowds.groupBy("id").agg(F.expr("bit_or(shiftleft(1, conv(hex(substring(path, 1, 1)), 16, 10)::int))").alias("crowded"))
    crowd_links = _crowd_links(crowds, docs, words, percent)
    # Most sets have no partner: find the others with a coarse sketch, and go on with those.
    alone = distinct.join(trees, "id", "left").withColumns({"crowded": F.coalesce("crowded", F.lit(0)), "group": F.col("id")})
    members = store(alone.join(_neighbours(alone, percent, few=True, sketch=COARSE).select("id").distinct(), "id"), "members")
    groups = connected_components(crowd_links)
    for few in (True, True, False):
        grouped = members.drop("group").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
        pairs = _neighbours(grouped, percent, few)
        more = _links(_two_partners(pairs) if few else pairs, docs, words, percent)
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    of_set = distinct.select("set_a", "set_b", "id").join(groups, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sets.join(of_set, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their pairs of neighbouring words."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"), words=2, percent=80)
