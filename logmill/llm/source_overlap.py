"""How much text the sources of a corpus share, to choose which of them to keep.

A passage is 13 words in a row.  Blocks of documents send the hash of each of their
passages to one bucket of the hash space, which answers with the sources that have it
too.  A passage that very many documents hold is sent once by each block and source.

Hashes travel in runs: hashes with the same sources follow one another, and each run is
described once by its length, the number of its sources and the sources themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import blocks as B
from logmill.llm.hashing import mix
from logmill.llm.repeated_passages import Words
from logmill.llm.tables import read_corpus, store

PASSAGE_WORDS = 13
SHARES_SCHEMA = "source_id LONG, other_id LONG, words LONG"


def plain_words(text: F.Column) -> F.Column:
    """The runs of letters, marks and digits of a text in lower case, with spaces between them."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+", " ")


def _runs(marks: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Length and sources of each run."""
    numbers, at = np.frombuffer(marks, dtype=np.int64), 0
    while at < len(numbers):
        size, sources = int(numbers[at]), int(numbers[at + 1])
        yield size, numbers[at + 2 : at + 2 + sources]
        at += 2 + sources


def _rows(bucket: list[int], block: list[int], keys: list[bytes], marks: list[bytes]) -> pa.Table:
    return pa.table({"bucket": pa.array(bucket, pa.int32()), "block": pa.array(block, pa.int64()), "kind": pa.array([0] * len(keys), pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "marks": pa.array(marks, pa.binary())})


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before, and the end."""
    n = len(columns[0])
    new = np.ones(n, dtype=bool)
    if n:
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.append(np.flatnonzero(new), n)


def _send(block: B.Block, buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    words = Words(block)
    starts, _ = words.starts(length)
    hashes = words.hashes.runs(starts, starts + length)
    sources = block.ids[np.searchsorted(words.of_doc, starts, side="right") - 1]
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((hashes, sources, bucket))
    bucket, sources, hashes = bucket[order], sources[order], hashes[order]
    first = _edges(bucket, sources, hashes)[:-1]
    bucket, sources, hashes = bucket[first], sources[first], hashes[first]
    found, keys, marks = [], [], []
    edges = _edges(bucket)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        runs = _edges(sources[a:b])
        found.append(int(bucket[a]))
        keys.append(hashes[a:b].tobytes())
        marks.append(np.stack([np.diff(runs), np.ones(len(runs) - 1, dtype=np.int64), sources[a:b][runs[:-1]]], axis=1).astype(np.int64).tobytes())
    yield from _rows(found, [block.block] * len(found), keys, marks).to_batches()


def _resolve(table: pa.Table) -> pa.Table:
    """Tells each block which of its passages several sources have, and which sources."""
    keys, sources, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for row, (key, mark) in enumerate(zip(table.column("keys"), table.column("marks"))):
        keys.append(np.frombuffer(key.as_py(), dtype=np.uint64))
        sources.extend(np.full(size, of_run[0]) for size, of_run in _runs(mark.as_py()))
        rows.append(np.full(len(keys[-1]), row))
    keys, sources, rows = np.concatenate(keys), np.concatenate(sources), np.concatenate(rows)
    order = np.lexsort((sources, keys))
    keys, sources, rows = keys[order], sources[order], rows[order]
    passage = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1]))[: len(keys)])
    pairs = _edges(keys, sources)[:-1]
    count = np.bincount(passage[pairs])
    # Passages with the same sources have the same sum of mixed source ids.
    total = np.zeros(len(count), dtype=np.uint64)
    np.add.at(total, passage[pairs], mix(sources[pairs].astype(np.uint64)))
    first_pair = np.concatenate(([0], np.cumsum(count)[:-1])).astype(np.int64) if len(count) else count
    shared = np.flatnonzero((count > 1)[passage]) if len(count) else np.zeros(0, dtype=np.int64)
    order = shared[np.lexsort((keys[shared], total[passage[shared]], rows[shared]))]
    # A block that sent a passage for several sources gets one answer.
    order = order[_edges(rows[order], keys[order])[:-1]]
    bucket, block, out_keys, marks = [], [], [], []
    edges = _edges(rows[order])
    buckets, blocks = table.column("bucket").to_numpy(), table.column("block").to_numpy()
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = order[a:b]
        runs = _edges(total[passage[part]])
        description = []
        for c, d in zip(runs[:-1].tolist(), runs[1:].tolist()):
            p = passage[part[c]]
            description += [[d - c, count[p]], sources[pairs[first_pair[p] : first_pair[p] + count[p]]]]
        bucket.append(int(buckets[rows[part[0]]]))
        block.append(int(blocks[rows[part[0]]]))
        out_keys.append(keys[part].tobytes())
        marks.append(np.concatenate(description).astype(np.int64).tobytes())
    return _rows(bucket, block, out_keys, marks)


def _shares(block: B.Block, got: pa.Table, length: int) -> pa.Table:
    """Words of each source in a block, and those in passages that another source has too."""
    words = Words(block)
    starts, _ = words.starts(length)
    hashes = words.hashes.runs(starts, starts + length)
    order = np.argsort(hashes, kind="stable")
    hashes, starts = hashes[order], starts[order]
    doc = np.searchsorted(words.of_doc, starts, side="right") - 1
    places: dict[int, list[np.ndarray]] = {}
    for key, mark in zip(got.column("keys"), got.column("marks")):
        keys, at = np.frombuffer(key.as_py(), dtype=np.uint64), 0
        for size, sources in _runs(mark.as_py()):
            run = keys[at : at + size]
            at += size
            low, high = np.searchsorted(hashes, run), np.searchsorted(hashes, run, side="right")
            n = high - low
            found = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            for source in sources.tolist():
                places.setdefault(source, []).append(found)
    own, size = np.unique(block.ids, return_inverse=True)
    rows = [(own, np.full(len(own), None), np.bincount(size, weights=np.diff(words.of_doc)))]
    for other, parts in places.items():
        found = np.concatenate(parts)
        found = found[block.ids[doc[found]] != other]
        found = found[np.argsort(starts[found])]
        if len(found):
            # A passage covers its words up to the start of the next one in the same document.
            step = np.append(np.diff(starts[found]), length)
            covered = np.where(np.append(np.diff(doc[found]), 1) == 0, np.minimum(step, length), length)
            of, at = np.unique(block.ids[doc[found]], return_inverse=True)
            rows.append((of, np.full(len(of), other, dtype=object), np.bincount(at, weights=covered)))
    source, other, n = (np.concatenate(x) for x in zip(*rows))
    return pa.table({"source_id": pa.array(source, pa.int64()), "other_id": pa.array(other.tolist(), pa.int64()), "words": pa.array(n.astype(np.int64))})


def source_overlap(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(source, other_source, words, shared_words) for each ordered pair of sources that share a passage.

    ``words`` counts all words of ``source``, and ``shared_words`` those inside a passage of
    ``length`` words that ``other_source`` has as well.  Takes ``source`` and ``text``; other
    columns are ignored.  Rows without a source or a text are left out, and repeated rows
    count each time.  Case, white space and punctuation between words don't matter.
    """
    named = docs.where("source IS NOT NULL AND text IS NOT NULL").select(F.xxhash64("source").alias("doc_id"), "source", "text")
    packed = B.pack_documents(named.select("doc_id", plain_words(F.col("text")).alias("text")))
    buckets = B.bucket_count(packed)
    replies = B.ask(packed, lambda block: _send(block, buckets, length), _resolve)
    shares = store(B.with_answers(packed, replies, lambda block, got: _shares(block, got, length), SHARES_SCHEMA)
                   .groupBy("source_id", "other_id").agg(F.sum("words").alias("words")), "source-shares")
    names = store(named.select(F.col("doc_id").alias("id"), "source").distinct(), "source-names")
    totals = shares.where("other_id IS NULL").select("source_id", "words")
    return (shares.where("other_id IS NOT NULL").withColumnRenamed("words", "shared_words").join(totals, "source_id")
            .join(names.withColumnRenamed("id", "source_id"), "source_id")
            .join(names.select(F.col("id").alias("other_id"), F.col("source").alias("other_source")), "other_id")
            .select("source", "other_source", "words", "shared_words"))


def corpus_overlap_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text that each pair of sources of the whole corpus shares."""
    return source_overlap(read_corpus(spark, data_dir, "documents"))
