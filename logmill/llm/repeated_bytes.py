"""Removal of long byte strings that occur more than once in a corpus, by sorted suffixes.

Sorting every suffix of a corpus would move many times its size.  Two facts keep
the sorted part small without losing a repeat:

* A window of ``window`` bytes has an *anchor*: the half-window string inside it with
  the smallest hash (the leftmost of equals).  Equal windows have equal anchors at equal
  offsets.  So a window whose anchor string occurs once in the corpus is unique.
* Neighbouring windows with the same anchor form one *run*.  When the whole
  stretch of a run occurs twice, all its windows do.

Only suffixes of runs that share their anchor but not their stretch — the edges of
repeats — are sorted.  Splitters sampled from the texts deal them out by their
leading bytes, each bucket sorts its suffixes by leading bytes and then by a
digest of the whole window, and equal neighbours are repeats.  Equal suffixes have
equal leading bytes, so no repeat lies across two buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import blocks as B
from logmill.llm.hashing import BYTE_VALUES, RunHashes, sliding_minimum
from logmill.llm.tables import read_corpus, store

WINDOW = 200
OUTPUT_SCHEMA = "doc_id LONG, n_bytes LONG, n_removed LONG, n_spans LONG, kept_sha256 STRING"

STRETCHES, SUFFIXES = 1, 2
# What a block learns about the stretch of a run.
REPEATED, COMPARE = 1, 2


class Runs:
    """Runs of neighbouring windows with the same anchor: first and end window, anchor, stretch."""

    def __init__(self, block: B.Block, window: int):
        gram = window // 2
        self.hashes = RunHashes(BYTE_VALUES[block.text])
        grams = self.hashes.windows(gram)
        n = len(block.text) - window + 1
        if n <= 0:
            self.first = self.end = np.zeros(0, dtype=np.int64)
            self.anchor = self.stretch = np.zeros(0, dtype=np.uint64)
            return
        smallest = sliding_minimum(grams, window - gram + 1)
        inside = np.zeros(n + 1, dtype=bool)
        for start, size in zip(block.starts.tolist(), block.sizes.tolist()):
            if size >= window:
                inside[start : start + size - window + 1] = True
        # A new anchor: another value, or the old one was the first string of the window before.
        change = np.ones(n + 1, dtype=bool)
        change[1:n] = (smallest[1:] != smallest[:-1]) | (grams[: n - 1] == smallest[:-1])
        change[1:] |= inside[1:] != inside[:-1]
        edges = np.flatnonzero(change)
        keep = inside[edges[:-1]]
        self.first, self.end = edges[:-1][keep], edges[1:][keep]
        self.anchor = smallest[self.first]
        self.stretch = self.hashes.runs(self.first, self.end - 1 + window) & ~np.uint64(1)

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen runs."""
        sizes = (self.end - self.first)[chosen]
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(self.first[chosen], sizes) + offsets


def _leading(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first eight bytes at each start as a number that sorts as they do."""
    lead = np.zeros(len(starts), dtype=np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | text[starts + k]
    return lead


def _splitters(blocks: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes that cut the suffixes into buckets of about equal size.

    Taken from 256 places of each block; they only balance the buckets.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in B.read_blocks(batch):
                if len(block.text) > 8:
                    places = np.linspace(0, len(block.text) - 9, 256).astype(np.int64)
                    lead = (_leading(block.text, places) >> np.uint64(1)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"lead": pa.array(lead)})

    shares = [k / buckets for k in range(1, buckets)]
    found = blocks.mapInArrow(sample, "lead LONG").agg(F.percentile_approx("lead", shares, 10000)).first()[0]
    return np.unique(np.array(found or [], dtype=np.uint64))


def _resolve_stretches(table: pa.Table) -> pa.Table:
    anchors, marks, rows = B.gather(table, np.uint64, np.uint64)
    stretches, twice = marks & ~np.uint64(1), (marks & np.uint64(1)).astype(np.int64)
    order = np.lexsort((rows, stretches, anchors))
    anchors, stretches, twice, rows = anchors[order], stretches[order], twice[order], rows[order]
    new_anchor = np.concatenate(([True], anchors[1:] != anchors[:-1]))[: len(anchors)]
    new_stretch = new_anchor | np.concatenate(([True], stretches[1:] != stretches[:-1]))[: len(anchors)]
    of_anchor, of_stretch = np.cumsum(new_anchor) - 1, np.cumsum(new_stretch) - 1
    copies = np.bincount(of_stretch, weights=1 + twice)[of_stretch] >= 2
    kinds = np.bincount(of_anchor, weights=new_stretch)[of_anchor] >= 2
    # One copy of a stretch stands for all of them when suffixes are compared.
    verdict = copies * REPEATED + (kinds & new_stretch) * COMPARE
    hit = verdict > 0
    return B.answers(table, STRETCHES, stretches[hit], verdict[hit].astype(np.uint8), rows[hit])


def _resolve_suffixes(table: pa.Table) -> pa.Table:
    leading, marks, rows = B.gather(table, np.uint64, np.uint64)
    digests, twice = marks & ~np.uint64(1), (marks & np.uint64(1)).astype(np.int64)
    order = np.lexsort((digests, leading))
    leading, digests, twice, rows = leading[order], digests[order], twice[order], rows[order]
    new = np.concatenate(([True], (digests[1:] != digests[:-1]) | (leading[1:] != leading[:-1])))[: len(order)]
    group = np.cumsum(new) - 1
    hit = np.bincount(group, weights=1 + twice)[group] >= 2
    return B.answers(table, SUFFIXES, digests[hit], np.zeros(hit.sum(), dtype=np.uint8), rows[hit])


def _learned(got: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of one kind of answers, and their marks."""
    keys, marks, _ = B.gather(got.filter(pa.compute.equal(got.column("kind"), kind)), np.uint64, np.uint8)
    order = np.argsort(keys)
    return keys[order], marks[order]


def _marks_of(values: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The mark of each value, 0 for one that isn't among the keys."""
    if not len(keys):
        return np.zeros(len(values), dtype=np.uint8)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, marks[at], 0)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of each text without the strings of ``window`` bytes that occur twice.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A byte goes when any
    string of ``window`` bytes over it also starts elsewhere in the corpus, in the same
    document or another; all copies go.  Returns one row for each input row: the size
    in bytes, the bytes and the maximal spans removed, and the SHA-256 of what is left.
    Null, empty and short texts lose nothing; rows with a repeated ``doc_id`` are
    documents of their own.
    """
    packed = B.pack_documents(docs)
    buckets = B.bucket_count(packed)

    def send_stretches(block: B.Block) -> Iterator[pa.RecordBatch]:
        runs = Runs(block, window)
        stretches, first, counts = np.unique(runs.stretch, return_index=True, return_counts=True)
        anchors = runs.anchor[first]
        yield B.messages(block.block, STRETCHES, (anchors % np.uint64(buckets)).astype(np.int32), anchors,
                         stretches | (counts > 1).astype(np.uint64))

    about_stretches = store(B.ask(packed, send_stretches, _resolve_stretches), "stretches")
    splitters = _splitters(packed, buckets)

    def send_suffixes(block: B.Block, got: pa.Table) -> pa.Table:
        runs = Runs(block, window)
        verdict = _marks_of(runs.stretch, *_learned(got, STRETCHES))
        starts = runs.windows(verdict & COMPARE > 0)
        digests = runs.hashes.runs(starts, starts + window) & ~np.uint64(1)
        digests, first, counts = np.unique(digests, return_index=True, return_counts=True)
        leading = _leading(block.text, starts[first])
        order = np.argsort(leading, kind="stable")
        leading, marks = leading[order], (digests | (counts > 1).astype(np.uint64))[order]
        dealt = np.searchsorted(splitters, leading >> np.uint64(1), side="right")
        return pa.Table.from_batches([B.messages(block.block, SUFFIXES, dealt, leading, marks)])

    about_suffixes = B.answered(B.with_answers(packed, about_stretches, send_suffixes, B.MESSAGE_SCHEMA),
                                _resolve_suffixes)

    def cut(block: B.Block, got: pa.Table) -> pa.Table:
        runs = Runs(block, window)
        verdict = _marks_of(runs.stretch, *_learned(got, STRETCHES))
        repeated = np.zeros(len(block.text) + 1, dtype=np.int64)
        repeated[runs.windows(verdict & REPEATED > 0)] = 1
        starts = runs.windows(verdict == COMPARE)
        digests = runs.hashes.runs(starts, starts + window) & ~np.uint64(1)
        known, _ = _learned(got, SUFFIXES)
        repeated[starts[_marks_of(digests, known, np.ones(len(known), dtype=np.uint8)) > 0]] = 1
        total = np.concatenate((np.zeros(window, dtype=np.int64), np.cumsum(repeated[:-1])))
        gone = total[window:] > total[:-window]
        out = {"doc_id": block.ids, "n_bytes": block.sizes, "n_removed": [], "n_spans": [], "kept_sha256": []}
        for start, size in zip(block.starts.tolist(), block.sizes.tolist()):
            text, cut_here = block.text[start : start + size], gone[start : start + size]
            removed = int(cut_here.sum())
            spans = int(np.count_nonzero(cut_here[1:] & ~cut_here[:-1]) + cut_here[0]) if removed else 0
            kept = text[~cut_here] if removed else text
            out["n_removed"].append(removed)
            out["n_spans"].append(spans)
            out["kept_sha256"].append(hashlib.sha256(kept.tobytes()).hexdigest())
        return pa.table(out, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                               ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    return B.with_answers(packed, about_stretches.unionByName(about_suffixes), cut, OUTPUT_SCHEMA)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that the corpus holds more than once."""
    return remove_repeated_bytes(read_corpus(spark, data_dir, "documents"))
