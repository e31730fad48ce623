"""Token totals of a corpus, kept up to date from batches of changes.

A change is signed: an inserted document adds its tokens, a deleted one takes them away,
and a revision does both, because it may move a document to another source or language.  Each batch is summed by source, language and
tokenizer version before it is stored, so totals come from a few small rows, however
large the corpus is.  A batch may arrive again, or be written by two attempts at once:
totals take the first committed attempt of each batch only.
"""

from __future__ import annotations

import base64
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.functions.dates import utc_date
from logmill.llm.tables import read_corpus, store
from logmill.session import new_output_dir

KEYS = ("source", "lang", "tokenizer")
DELTA_SCHEMA = "source STRING, lang STRING, tokenizer STRING, documents LONG, tokens LONG, batch STRING, attempt STRING"
COMMIT_SCHEMA = "batch STRING, attempt STRING, committed_at TIMESTAMP"
#: Tokenizer versions with their rank files.
TOKENIZERS = {"byte_bpe_50k": "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k": "byte_bpe_multi_50k.tiktoken"}
#: How byte-pair tokenizers divide a text before they look up its pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_count(text: Column, rank_file: str, tokenizer_dir: str | None = None) -> Column:
    """Tokens of a text under the byte-pair ranks in ``rank_file``; 0 for null.

    ``tokenizer_dir`` must be readable on every executor and defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file)
    loaded = []

    @F.pandas_udf("long")
    def count(texts):
        import tiktoken
        if not loaded:
            with open(path) as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
            loaded.append(tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
        return texts.map(lambda t: len(loaded[0].encode_ordinary(t)))

    return count(F.coalesce(text, F.lit("")))


def signed_changes(history: DataFrame) -> DataFrame:
    """What each change of a document takes from its old keys and adds to its new ones.

    ``history`` has ``change_id``, which grows with the changes of a ``doc_id``, ``source``, ``lang``,
    ``tokenizer`` and ``tokens`` after the change, null where the document is deleted, and
    ``batch``.  A change that is delivered again, however late, counts once.  Deleting a
    document twice takes it away once.
    """
    of_doc = Window.partitionBy("doc_id", "tokenizer").orderBy("change_id")
    null = F.lit(None).cast("long")
    before = F.lag(F.struct("source", "lang", "tokens")).over(of_doc)
    steps = F.array(F.struct("old.source", "old.lang", F.col("old.tokens").alias("old_tokens"), null.alias("new_tokens")),
                    F.struct("source", "lang", null.alias("old_tokens"), F.col("tokens").alias("new_tokens")))
    return (history.dropDuplicates(["doc_id", "tokenizer", "change_id"]).withColumn("old", before)
            .select("batch", "tokenizer", F.inline(steps))
            .where("old_tokens IS NOT NULL OR new_tokens IS NOT NULL"))


def signed_totals(changes: DataFrame, *more_keys: str) -> DataFrame:
    """Documents and tokens that a batch adds to or takes from each source, language and tokenizer.

    A change has these keys, ``old_tokens`` (null for an insert) and ``new_tokens`` (null for a
    delete).  Null keys form a group of their own.
    """
    there = lambda name: F.col(name).isNotNull().cast("long")
    value = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return changes.groupBy(*KEYS, *more_keys).agg(F.sum(there("new_tokens") - there("old_tokens")).alias("documents"),
                                      F.sum(value("new_tokens") - value("old_tokens")).alias("tokens"))


class TokenTotals:
    """The stored batches below one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store a batch.  Doing it again, after success or failure, changes no total."""
        attempt = uuid.uuid4().hex
        self._write(signed_totals(changes).withColumn("batch", F.lit(batch)), attempt)
        self._count(self.spark.range(1).select(F.lit(batch).alias("batch")), attempt)

    def commit_batches(self, changes: DataFrame) -> None:
        """Store all batches named in the column ``batch`` at once, each as ``commit`` does."""
        attempt = uuid.uuid4().hex
        self._write(signed_totals(changes, "batch"), attempt)
        written = self.spark.read.schema(DELTA_SCHEMA).parquet(f"{self.folder}/deltas")
        self._count(written.where(F.col("attempt") == attempt).select("batch").distinct(), attempt)

    def _write(self, deltas: DataFrame, attempt: str) -> None:
        deltas.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.folder}/deltas")

    def _count(self, batches: DataFrame, attempt: str) -> None:
        # Only these rows make the attempt count, so a job that dies before leaves nothing behind in the totals.
        batches.select("batch", F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at")) \
            .coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version, without empty groups."""
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/commits")
        first = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
        deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(f"{self.folder}/deltas")
        return (deltas.join(first, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents after every change of the documents that have a history.

    The table ``documents`` is one batch for each tokenizer; the table ``document_changes`` gives
    one for each tokenizer and UTC day.
    """
    docs, history = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "document_changes")
    totals = TokenTotals(spark, new_output_dir(spark, "token-totals"))
    for name, ranks in TOKENIZERS.items():
        tokens, tokenizer = token_count(F.col("text"), ranks), F.lit(name).alias("tokenizer")
        totals.commit(f"{name}/documents", docs.select("source", "lang", tokenizer, F.lit(None).cast("long").alias("old_tokens"), tokens.alias("new_tokens")))
        day = utc_date(F.col("changed_at")).cast("string")
        counted = store(history.select("change_id", "doc_id", "source", "lang", "deleted", tokenizer, tokens.alias("counted"),
                                       F.concat(F.lit(f"{name}/changes/"), day).alias("batch")), "changed-tokens")
        totals.commit_batches(signed_changes(counted.withColumn("tokens", F.when(~F.col("deleted"), F.col("counted")))))
    return totals.totals()
