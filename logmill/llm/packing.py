"""Training sequences in length buckets that waste the least padding.

Texts are cut into sequences of at most ``longest`` tokens.  The histogram of their lengths
over the whole corpus has at most ``longest`` entries, and dynamic programming finds the
bucket bounds with the least padding for it.  Batches of a fixed number of tokens are
then formed inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.llm.tables import read_corpus, store
from logmill.llm.token_totals import TOKENIZERS, token_count

TOKENIZER = "byte_bpe_50k"
LONGEST = 2048
BUCKETS = 16
BATCH_TOKENS = 65536
#: Sequences of a bucket that are numbered together; larger buckets are split into such parts.
PART_SEQUENCES = 50000


def best_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    n = len(lengths)
    if n == 0:
        return []
    number = np.concatenate(([0], np.cumsum([counts[x] for x in lengths.tolist()]))).astype(np.float64)
    # Padded tokens decide as padding does, because the tokens themselves are the same for all bounds.
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        new[0] = 0
        for end in range(1, n + 1):
            padded = cost[:end] + (number[end] - number[:end]) * lengths[end - 1]
            choice[end] = padded.argmin()
            new[end] = padded[choice[end]]
        cost = new
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(choice[end])
    return bounds[::-1]


def pack_sequences(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS, tokens: F.Column | None = None) -> DataFrame:
    """Sequences of all texts with their bucket and batch.

    ``tokens`` gives the number of tokens of a row and defaults to those of ``text`` under
    ``TOKENIZER``.  A row is one
    sequence of ``n_tokens`` tokens of document ``doc_id`` from token ``first_token`` on.
    ``padded_to`` is the length of its bucket, and no batch has more than ``batch_tokens``
    tokens with padding.  ``batch`` is unique together with ``padded_to`` and ``part``.
    Every token is in one sequence; texts without tokens have none.
    """
    if batch_tokens < longest:
        raise ValueError("a batch must hold the longest sequence")
    if tokens is None:
        tokens = token_count(F.col("text"), TOKENIZERS[TOKENIZER])
    # Stored, so that the filter on the total doesn't count all tokens a second time.
    counted = store(docs.select("doc_id", F.coalesce(tokens, F.lit(0)).cast("long").alias("total")), "token-numbers")
    sequences = store(counted.where("total > 0").select("doc_id", "total", F.explode(F.expr(f"sequence(0L, total - 1L, {longest}L)")).alias("first_token"))
                      .select("doc_id", "first_token", F.least(F.lit(longest), F.col("total") - F.col("first_token")).cast("int").alias("n_tokens")), "sequences")
    counts = {r.n_tokens: r["count"] for r in sequences.groupBy("n_tokens").count().collect()}
    bounds = best_bounds(counts, buckets)
    if not bounds:
        return sequences.selectExpr("doc_id", "first_token", "n_tokens", "0 AS padded_to", "0 AS part", "0L AS batch")
    in_bucket = {b: sum(c for n, c in counts.items() if low < n <= b) for low, b in zip([0, *bounds], bounds)}
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")), 1)
    parts = F.element_at(F.create_map(*(F.lit(x) for b in bounds for x in (b, -(-in_bucket[b] // PART_SEQUENCES)))), F.col("padded_to"))
    place = F.row_number().over(Window.partitionBy("padded_to", "part").orderBy("doc_id", "first_token")) - 1
    return (sequences.withColumn("padded_to", bucket)
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "first_token"), parts).cast("int"))
            .withColumn("batch", F.floor(place / F.floor(F.lit(batch_tokens) / F.col("padded_to")))))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length buckets and batches for the tokens of every document."""
    return pack_sequences(read_corpus(spark, data_dir, "documents"))
