"""Training texts that hold benchmark items: BM25 retrieval with block bounds, then overlap.

The benchmark items are indexed, and every passage of every training text is a query.
An item's score is the share of its own best BM25 score that the passage reaches.  Most
passages are skipped by the best scores in the blocks of postings, which can't lose an item
above the threshold; only the items of the blocks that are left are scored one by one.  Retrieved items are verified by the
share of their question and their answer that the text repeats word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.hashing import BYTE_VALUES, LOWER, RunHashes
from logmill.llm.tables import read_corpus

PASSAGE_WORDS = 64
LEAST_SCORE = 0.4
LEAST_OVERLAP = 0.5
#: Share of the question that tells a leak even where the answer is missing.
WHOLE_QUESTION = 0.8
GRAM = 5
BLOCK_ITEMS = 4
#: Items that are indexed and sent to the executors together; larger benchmarks take several rounds,
#: with the same word weights and passages, so that their number changes no result.
SHARD_ITEMS = 5000
#: Share of an item's score that its most common terms may hold without being in the postings.
SLACK = 0.2
K1, B = 1.2, 0.75
LEAK_SCHEMA = "doc_id LONG, item_id LONG, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words in lower case, without punctuation."""
    data = LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.diff(inside)
    return RunHashes(BYTE_VALUES[data]).runs(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)) | np.uint64(1)


def _grams(words: np.ndarray) -> np.ndarray:
    return np.unique(RunHashes(words).windows(min(GRAM, len(words)))) if len(words) else words


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item in one text: the last sentence is the answer."""
    body = text.rstrip()
    cut = max(body[:-1].rfind(end) for end in (". ", "? ", "! ", "\n"))
    return (body[: cut + 1], body[cut + 1 :]) if cut > 0 else (body, "")


@dataclass
class ItemStatistics:
    """What the word weights and the passage length depend on, over all items that have words."""

    items: int
    words: int
    longest: int
    terms: np.ndarray
    #: Items that hold each term.
    frequency: np.ndarray

    @classmethod
    def of_words(cls, words: list[np.ndarray]) -> ItemStatistics:
        words = [w for w in words if len(w)]
        terms, frequency = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *map(np.unique, words)]), return_counts=True)
        return cls(len(words), sum(map(len, words)), max(map(len, words), default=0), terms, frequency)

    @classmethod
    def of_items(cls, items: DataFrame) -> ItemStatistics:
        """Counted by Spark; only the vocabulary of the benchmark comes back."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = cls.of_words([_words(t) for t in batch.column(0).to_pylist()])
                # The row without a term has the totals.
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array([None, *part.terms.view(np.int64).tolist()], pa.int64()), "items": pa.array([part.items, *part.frequency.tolist()], pa.int64()),
                    "words": pa.array([part.words] + [0] * len(part.terms), pa.int64()), "longest": pa.array([part.longest] + [0] * len(part.terms), pa.int64())})

        found = (items.select("text").mapInArrow(count, "term LONG, items LONG, words LONG, longest LONG").groupBy("term")
                 .agg(F.sum("items").alias("items"), F.sum("words").alias("words"), F.max("longest").alias("longest")).toArrow())
        total = found.filter(pa.compute.is_null(found.column("term"))).to_pylist() or [{"items": 0, "words": 0, "longest": 0}]
        found = found.filter(pa.compute.is_valid(found.column("term")))
        terms = found.column("term").to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(terms)
        return cls(total[0]["items"], total[0]["words"], total[0]["longest"], terms[order], found.column("items").to_numpy()[order])


class BenchmarkIndex:
    """Postings of some benchmark items in blocks, with bounds that skip most passages.

    Each item's most common terms, up to ``SLACK`` of its score together, are left out of the
    postings and added to its bound instead.  A posting is a block of items with the best
    score that the term has for one of them.  ``whole`` describes all items of the benchmark,
    where these are only a part.
    """

    def __init__(self, items: list[tuple[int, str]], whole: ItemStatistics | None = None):
        words = [(i, t, _words(t)) for i, t in items]
        words = [w for w in words if len(w[2])]
        self.ids = [i for i, _, _ in words]
        self.parts = [tuple(_grams(_words(part)) for part in split_item(t)) for _, t, _ in words]
        self.terms = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(w for _, _, w in words)]))
        sizes = np.array([len(w) for _, _, w in words], dtype=np.float64)
        whole = whole or ItemStatistics.of_words([w for _, _, w in words])
        self.half = max(PASSAGE_WORDS, whole.longest + 1) // 2
        counts = [np.unique(np.searchsorted(self.terms, w), return_counts=True) for _, _, w in words]
        frequency = whole.frequency[np.searchsorted(whole.terms, self.terms)]
        idf = np.log(1 + (whole.items - frequency + 0.5) / (frequency + 0.5))
        mean_size = whole.words / max(whole.items, 1)
        #: For each item, its terms and their scores, which add up to 1.
        self.items: list[tuple[np.ndarray, np.ndarray]] = []
        postings: dict[int, dict[int, float]] = {}
        self.needed = np.full(-(-len(words) // BLOCK_ITEMS), LEAST_SCORE)
        for item, (terms, tf) in enumerate(counts):
            score = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[item] / mean_size))
            score /= score.sum()
            self.items.append((terms, score))
            common = np.argsort(-frequency[terms], kind="stable")
            left_out = common[np.cumsum(score[common]) <= SLACK]
            block = item // BLOCK_ITEMS
            self.needed[block] = min(self.needed[block], LEAST_SCORE - score[left_out].sum())
            for k in set(range(len(terms))) - set(left_out.tolist()):
                blocks = postings.setdefault(int(terms[k]), {})
                blocks[block] = max(blocks.get(block, 0.0), float(score[k]))
        lengths = np.array([len(postings.get(t, ())) for t in range(len(self.terms) + 1)], dtype=np.int64)
        self.first = np.concatenate(([0], np.cumsum(lengths)))
        self.blocks = np.array([b for t in range(len(self.terms)) for b in postings.get(t, ())], dtype=np.int64)
        self.bounds = np.array([s for t in range(len(self.terms)) for s in postings.get(t, {}).values()])

    def retrieve(self, terms: np.ndarray) -> dict[int, float]:
        """Best score of each item that reaches the threshold in some passage of a text.

        Passages are two halves long and begin at every half.
        """
        found: dict[int, float] = {}
        step = 256 * self.half
        for start in range(0, len(terms), step):
            part = terms[start : start + step + self.half]
            sizes = self.first[part + 1] - self.first[part]
            total = int(sizes.sum())
            if not total:
                continue
            at = np.repeat(self.first[part], sizes) + np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            half, halves = np.repeat(np.arange(len(part)) // self.half, sizes), -(-len(part) // self.half)
            bound = np.bincount(half * len(self.needed) + self.blocks[at], weights=self.bounds[at],
                                minlength=halves * len(self.needed)).reshape(halves, -1)
            bound[:-1] += bound[1:].copy()
            for h, block in np.argwhere(bound >= self.needed - 1e-9).tolist():
                passage = part[h * self.half : (h + 2) * self.half]
                for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                    own, scores = self.items[item]
                    score = float(scores[np.isin(own, passage)].sum())
                    if score >= LEAST_SCORE:
                        found[item] = max(score, found.get(item, 0.0))
        return found

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """Verified items in a text: id, best score, overlap of the question and of the answer."""
        words = _words(text)
        if not len(words) or not self.ids:
            return []
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        terms = np.where(self.terms[at] == words, at, len(self.terms))
        scores = self.retrieve(terms)
        if not scores:
            return []
        runs = {n: np.unique(RunHashes(words).windows(n)) for n in range(1, GRAM + 1)}
        overlap = lambda part, n: float(np.isin(part, runs[n], assume_unique=True).mean()) if len(part) else 1.0
        out = []
        for item, score in sorted(scores.items()):
            question, answer = ((max(overlap(part, n) for n in range(1 if len(part) == 1 else GRAM, GRAM + 1))) for part in self.parts[item])
            if question >= LEAST_OVERLAP and (answer >= LEAST_OVERLAP or question >= WHOLE_QUESTION):
                out.append((self.ids[item], score, question, answer))
        return out


def benchmark_indexes(items: DataFrame, most: int = SHARD_ITEMS) -> list[BenchmarkIndex]:
    """Indexes of all items, about ``most`` in each.  Items without an id or words are left out."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    shards, whole = max(1, -(-items.count() // most)), ItemStatistics.of_items(items)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(shards))
    return [BenchmarkIndex(sorted(tuple(r) for r in items.where(shard == k).collect()), whole) for k in range(shards)]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id) of every benchmark item that a text holds, with score and overlaps.

    Takes ``doc_id`` and ``text`` of the texts, ``item_id`` and ``text`` of the items; other
    columns are ignored.  Case and punctuation don't count.  Null and empty texts hold nothing.
    """
    def search(index: BenchmarkIndex) -> DataFrame:
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc, *leak) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for leak in index.leaks(text.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(leaks, LEAK_SCHEMA)

    found = [search(index) for index in benchmark_indexes(items)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    for index in benchmark_indexes(items):
        clean = F.pandas_udf(lambda texts, index=index: texts.map(lambda t: not index.leaks(t)), "boolean")
        docs = docs.where(clean(F.coalesce("text", F.lit(""))))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, and the item."""
    return find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
