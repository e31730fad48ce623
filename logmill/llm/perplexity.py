"""Quality rules with the perplexity of a character n-gram model.

Spark counts the n-grams of all texts.  Characters are folded into 64 symbols first, so a
model of ``ORDER`` symbols has at most 64 ** ORDER entries whatever the corpus holds, and
fits on every executor.  The model is modified Kneser-Ney, kept as arrays that are sorted by
n-gram code.  A text is rejected when its perplexity lies outside the band of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.hashing import BYTE_VALUES, IS_SPACE, RunHashes, word_bounds
from logmill.llm.tables import read_corpus, store

ORDER = 4
SYMBOLS = 64
LEAST_WORDS = 50
#: How many interquartile ranges beyond the quartiles the band of a language reaches.
BAND = 3.0
SLICE_BYTES = 1 << 20

#: a-z, then capitals, digits and white space as one symbol each, then the other printable
#: ASCII characters, and what is left for the bytes of other characters.
_FOLD = np.zeros(256, dtype=np.uint32)
_FOLD[97:123] = np.arange(26)
_FOLD[65:91], _FOLD[48:58], _FOLD[IS_SPACE] = 26, 27, 28
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
_FOLD[_marks] = 29 + np.arange(len(_marks)) % 24
_FOLD[128:] = 53 + np.arange(128) % 11
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(b"#*$%&|<>")] = True

METRICS_SCHEMA = ("doc_id LONG, lang STRING, n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, "
                  "n_repeat_words LONG, log_perplexity DOUBLE")


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Code of the n-gram that ends at each byte; the text is led in by white space."""
    symbols = np.concatenate((np.full(ORDER - 1, 28, dtype=np.uint32), _FOLD[data]))
    codes = np.zeros(len(data), dtype=np.uint32)
    for k in range(ORDER):
        codes = codes * np.uint32(SYMBOLS) + symbols[k : k + len(data)]
    return codes


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for k, text in enumerate(batch.column(0)):
                held.append(gram_codes(np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)))
                size += len(held[-1])
                if size >= 8 * SLICE_BYTES or k == len(batch) - 1:
                    grams, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"gram": pa.array(grams.astype(np.int32)), "n": pa.array(n.astype(np.int64))})
                    held, size = [], 0

    return docs.select("text").mapInArrow(count, "gram INT, n LONG").groupBy("gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """log10 probability of each counted n-gram's last symbol, in the order of the codes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        self.grams, counts = grams[order].astype(np.uint32), counts[order].astype(np.float64)
        # Lower orders count the different symbols before an n-gram instead of its occurrences.
        levels = [(self.grams, counts)]
        for n in range(ORDER - 1, 0, -1):
            shorter, kinds = np.unique(levels[-1][0] % np.uint32(SYMBOLS**n), return_counts=True)
            levels.append((shorter, kinds.astype(np.float64)))
        below, lower = np.arange(SYMBOLS, dtype=np.uint32), np.full(SYMBOLS, 1 / SYMBOLS)
        for n, (codes, count) in zip(range(1, ORDER + 1), reversed(levels)):
            of_count = [max(np.count_nonzero(count == k), 1) for k in (1, 2, 3, 4)]
            y = of_count[0] / (of_count[0] + 2 * of_count[1])
            discounts = np.clip([0, *(k - (k + 1) * y * of_count[k] / of_count[k - 1] for k in (1, 2, 3))], 0.05, [1, 0.95, 1.9, 2.9])
            taken = discounts[np.minimum(count, 3).astype(int)]
            _, context = np.unique(codes // np.uint32(SYMBOLS), return_inverse=True)
            total, free = np.bincount(context, weights=count), np.bincount(context, weights=taken)
            rest = lower[np.searchsorted(below, codes % np.uint32(SYMBOLS ** max(n - 1, 1)))]
            below, lower = codes, (count - taken + free[context] * rest) / total[context]
        self.logs = np.log10(lower).astype(np.float32)

    def log_perplexity(self, data: np.ndarray) -> float:
        """log10 of the perplexity for a symbol of a text that was counted; 0 for an empty one."""
        if not len(data):
            return 0.0
        total = sum(float(self.logs[np.searchsorted(self.grams, codes)].sum(dtype=np.float64)) for codes in np.array_split(gram_codes(data), 1 + len(data) // SLICE_BYTES))
        return -total / len(data)


def text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, marks like ``#``, repeated lines and words in repeated runs of three."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    begin, end = word_bounds(data)
    chars = int(np.count_nonzero(~IS_SPACE[data] & ((data & 0xC0) != 0x80)))
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    repeated = np.zeros(len(begin) + 3, dtype=np.int64)
    windows = RunHashes(RunHashes(BYTE_VALUES[data]).runs(begin, end) | np.uint64(1)).windows(3)
    if len(windows):
        _, group, counts = np.unique(windows, return_inverse=True, return_counts=True)
        more = counts[group] > 1
        for k in range(3):
            repeated[k : k + len(more)] |= more
    return len(begin), chars, int(np.count_nonzero(_IS_MARK[data])), len(lines) - len(set(lines)), int(repeated.sum())


def quality_rules(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Metrics of each text, whether it fails the basic rules, and whether it is kept.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A text fails with fewer
    than 50 words, or when more than half of its words lie in repeated runs of three.  Others are
    kept when their perplexity is at most ``band`` interquartile ranges outside the quartiles of
    their language.  Null texts have no words; rows without a language form one of their own.
    """
    counted = count_grams(docs).toArrow()
    model = KneserNey(counted.column("gram").to_numpy(), counted.column("n").to_numpy())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("doc_id", pa.int64()), ("lang", pa.string()), *((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("log_perplexity", pa.float64())]
        for batch in batches:
            rows = [(*text_metrics(t.as_py()), model.log_perplexity(np.frombuffer((t.as_py() or "").encode(), dtype=np.uint8))) for t in batch.column(2)]
            columns = [batch.column(0), batch.column(1), *([r[k] for r in rows] for k in range(6))]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) if isinstance(c, list) else c for c, (_, kind) in zip(columns, kinds)], names=[n for n, _ in kinds])

    measured = store(docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), "text")
                     .mapInArrow(measure, METRICS_SCHEMA), "text-metrics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quartiles = measured.where(~failed).groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    bands = quartiles.select("lang", (low - band * (high - low)).alias("least"), (high + band * (high - low)).alias("most"))
    inside = F.col("log_perplexity").between(F.col("least"), F.col("most"))
    return (measured.join(bands, "lang", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    F.pow(F.lit(10.0), "log_perplexity").alias("perplexity")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdict of the quality rules for every document."""
    return quality_rules(read_corpus(spark, data_dir, "documents"))
