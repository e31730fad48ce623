"""Removal of word passages that an earlier document already holds, by fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window.  Any
window of ``window`` words holds one whole reference block of its own document, so
two equal windows in different places always share a block of one of them with a
rolling window of the other:

1. every rolling half-window probes the index of reference blocks; a hit is one that
   also occurs in another place;
2. hits grow to the windows around them, and these are compared over their full
   length; overlapping repeats join into maximal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logmill.llm import blocks as B
from logmill.llm.hashing import RunHashes, word_bounds, word_hashes
from logmill.llm.tables import read_corpus, store

WINDOW = 20
OUTPUT_SCHEMA = "doc_id LONG, n_words LONG, n_removed LONG, kept_sha256 STRING"

PROBES, WINDOWS = 1, 2
# Marks of a probe: it is a reference block here; it occurs twice here.
REFERENCE, TWICE = 1, 2
_BYTE_SHIFT = np.uint64(32)


class Words:
    """The words of a block, the first word of each document and the hashes of their runs."""

    def __init__(self, block: B.Block):
        self.begin, self.stop = word_bounds(block.text)
        self.hashes = RunHashes(word_hashes(block.text, self.begin, self.stop) | np.uint64(1))
        edges = np.append(block.starts, len(block.text))
        self.of_doc = np.searchsorted(self.begin, edges)

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``length`` words inside one document, and their places in it."""
        first, counts = self.of_doc[:-1], np.diff(self.of_doc)
        room = np.maximum(counts - length + 1, 0)
        places = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
        return np.repeat(first, room) + places, places


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash.  The other half chooses the bucket, and a chance hit only
    brings windows to the second comparison that it then finds to be unique."""
    return (hashes >> _BYTE_SHIFT).astype(np.uint32)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int32)


def _resolve_probes(table: pa.Table) -> pa.Table:
    keys, marks, rows = B.gather(table, np.uint32, np.uint8)
    order = np.argsort(keys, kind="stable")
    keys, marks, rows = keys[order], marks[order], rows[order]
    group = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1]))[: len(keys)])
    places = np.bincount(group, weights=1 + (marks & TWICE > 0))
    references = np.bincount(group, weights=marks & REFERENCE)
    hit = ((places >= 2) & (references >= 1))[group]
    return B.answers(table, PROBES, keys[hit], np.zeros(hit.sum(), dtype=np.uint8), rows[hit])


def _resolve_windows(table: pa.Table) -> pa.Table:
    """Tells a block which of its windows an earlier document in another block holds."""
    keys, docs, rows = B.gather(table, np.uint64, np.int64)
    order = np.lexsort((rows, docs, keys))
    keys, rows = keys[order], rows[order]
    later = np.concatenate(([False], keys[1:] == keys[:-1]))[: len(keys)]
    return B.answers(table, WINDOWS, keys[later], np.zeros(later.sum(), dtype=np.uint8), rows[later])


def _known(got: pa.Table, kind: int, dtype: type, values: np.ndarray) -> np.ndarray:
    keys, _, _ = B.gather(got.filter(pa.compute.equal(got.column("kind"), kind)), dtype, np.uint8)
    keys.sort()
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of each text without the passages that occur earlier in the corpus.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A word goes when a window
    of ``window`` words over it also starts earlier: in a document with a smaller id, or
    further up in the same one.  So the first copy of each passage stays.  Returns one
    row for each input row: its words, the words removed, and the SHA-256 of the words
    left, joined by one space.  Null and empty texts have no words.  Rows that share a
    ``doc_id`` are documents of their own, in an order that is fixed for one run.
    """
    half = window // 2
    packed = B.pack_documents(docs)
    buckets = B.bucket_count(packed)

    def send_probes(block: B.Block) -> Iterator[pa.RecordBatch]:
        words = Words(block)
        starts, places = words.starts(half)
        hashes = words.hashes.runs(starts, starts + half)
        order = np.argsort(hashes, kind="stable")
        hashes, reference = hashes[order], (places % half == 0)[order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)])
        if len(first):
            marks = np.logical_or.reduceat(reference, first) * REFERENCE
            marks = marks + (np.diff(np.append(first, len(hashes))) > 1) * TWICE
            yield B.messages(block.block, PROBES, _bucket(hashes[first], buckets), _short(hashes[first]),
                             marks.astype(np.uint8))

    about_probes = store(B.ask(packed, send_probes, _resolve_probes), "probes")

    def candidates(block: B.Block, words: Words, got: pa.Table) -> np.ndarray:
        """Starts of the windows that hold a hit."""
        starts, _ = words.starts(half)
        hits = starts[_known(got, PROBES, np.uint32, _short(words.hashes.runs(starts, starts + half)))]
        count = np.zeros(len(words.begin) + window + 1, dtype=np.int64)
        count[hits + 1] = 1
        count = np.cumsum(count)
        starts, _ = words.starts(window)
        return starts[count[starts + window - half + 1] > count[starts]]

    def send_windows(block: B.Block, got: pa.Table) -> pa.Table:
        words = Words(block)
        starts = candidates(block, words, got)
        hashes, first = np.unique(words.hashes.runs(starts, starts + window), return_index=True)
        docs_of = block.ids[np.searchsorted(words.of_doc, starts[first], side="right") - 1]
        return pa.Table.from_batches([B.messages(block.block, WINDOWS, _bucket(hashes, buckets), hashes, docs_of)])

    about_windows = B.answered(B.with_answers(packed, about_probes, send_windows, B.MESSAGE_SCHEMA), _resolve_windows)

    def cut(block: B.Block, got: pa.Table) -> pa.Table:
        words = Words(block)
        starts = candidates(block, words, got)
        hashes = words.hashes.runs(starts, starts + window)
        earlier = _known(got, WINDOWS, np.uint64, hashes)
        own_first = np.zeros(len(starts), dtype=bool)
        own_first[np.unique(hashes, return_index=True)[1]] = True
        delta = np.zeros(len(words.begin) + window + 1, dtype=np.int64)
        delta[starts[earlier | ~own_first]] = 1
        total = np.concatenate((np.zeros(window, dtype=np.int64), np.cumsum(delta)))
        gone = (total[window:] > total[:-window])[: len(words.begin)]
        removed = np.concatenate(([0], np.cumsum(gone)))
        out = {"doc_id": block.ids, "n_words": np.diff(words.of_doc), "n_removed": [], "kept_sha256": []}
        body = block.text.tobytes()
        for start, size, a, b in zip(block.starts.tolist(), block.sizes.tolist(), words.of_doc[:-1].tolist(),
                                     words.of_doc[1:].tolist()):
            kept = body[start : start + size].split()
            cut_here = int(removed[b] - removed[a])
            if cut_here:
                kept = [w for w, g in zip(kept, gone[a:b].tolist()) if not g]
            out["n_removed"].append(cut_here)
            out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.table(out, schema=pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                                               ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    return B.with_answers(packed, about_probes.unionByName(about_windows), cut, OUTPUT_SCHEMA)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word passages that an earlier one holds."""
    return remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
