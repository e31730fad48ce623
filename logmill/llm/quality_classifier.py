"""Document quality from supervised subword embeddings.

A text is the average of learned vectors of its words and character n-grams, which are
hashed into a fixed number of buckets.  A softmax layer on the average gives the chance
that the text is good.  The model is trained with stochastic gradient descent on a
bounded sample of labelled documents; scoring reads every whole text in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.hashing import BYTE_VALUES, RunHashes, word_bounds
from logmill.llm.tables import read_corpus

BUCKETS = 1 << 17
GRAMS = (2, 4)
REPEAT = 0
DIMENSIONS = 8
#: Most labelled documents that training reads.  Those with the smallest hashed ids are taken.
SAMPLE_DOCUMENTS = 4000
EPOCHS = 8
RATE = 0.2
GOOD_FROM = 0.7


def feature_buckets(text: bytes) -> np.ndarray:
    """Buckets of all words and character n-grams of a text, in no special order.

    A word that repeats the one before it counts as the ``REPEAT`` feature as well.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    hashes = RunHashes(BYTE_VALUES[data])
    begin, end = word_bounds(data)
    words = hashes.runs(begin, end)
    repeats = np.full(np.count_nonzero(words[1:] == words[:-1]), REPEAT, dtype=np.uint64)
    found = [words, repeats, *(hashes.windows(n) for n in GRAMS)]
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """Contribution of each bucket to the log odds of a good text, and their base value.

    The softmax of two classes over an average is the logistic function of an average,
    so one number for each bucket holds all that scoring needs of vectors and output layer.
    """

    weights: np.ndarray
    base: float

    def score(self, text: str | None) -> float:
        buckets = feature_buckets((text or "").encode())
        odds = self.base + (float(self.weights[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> QualityModel:
    """Fit vectors and output layer to (buckets, shares, label) examples by gradient steps."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, done = EPOCHS * max(len(examples), 1), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            buckets, shares, label = examples[k]
            rate = np.float32(RATE * (1 - done / steps))
            done += 1
            hidden = shares @ vectors[buckets]
            logits = output @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[label] -= 1
            back = error @ output
            output -= rate * np.outer(error, hidden)
            bias -= np.float32(0.05) * rate * error
            # Normalised, so that a step moves the average of a long text as far as that of a short one.
            vectors[buckets] -= (rate / max(shares @ shares, 1e-9) * shares)[:, None] * back
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Train on at most ``sample`` labelled documents whose id isn't held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without either are ignored.
    Without any labelled document, every text scores 0.5.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                buckets, counts = np.unique(feature_buckets((text.as_py() or "").encode()), return_counts=True)
                shares = (counts / max(counts.sum(), 1)).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"buckets": pa.array([buckets.tobytes()], pa.binary()), "shares": pa.array([shares.tobytes()], pa.binary()),
                                                  "quality": pa.array([label], pa.int32())})

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")
            .mapInArrow(features, "buckets BINARY, shares BINARY, quality INT").toArrow())
    examples = [(np.frombuffer(b.as_py(), dtype=np.int32), np.frombuffer(s.as_py(), dtype=np.float32), q.as_py())
                for b, s, q in zip(rows.column(0), rows.column(1), rows.column(2))]
    examples.sort(key=lambda e: (len(e[0]), e[0].tobytes()))
    return train(examples)


def held_out(doc_id: F.Column) -> F.Column:
    """True for the quarter of all documents that training never reads."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``: the chance from 0 to 1 that the text is good.

    Only ``text`` is read.  Null and empty texts get the score of a text without features.
    A column that is called ``quality_score`` already is replaced.
    """
    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return docs.withColumn("quality_score", score(F.coalesce("text", F.lit(""))))


def good_documents(docs: DataFrame, model: QualityModel, least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all columns as they were."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py() or "") >= least for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document, from labels of those not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = with_quality(docs, fit_quality_model(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))
