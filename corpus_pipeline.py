"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and is written as Parquet
before the next one reads it:

1. quality: documents that the classifier rejects go;
2. near_duplicates: one document of each group of near copies stays;
3. decontamination: documents that hold benchmark items go;
4. secrets: secrets inside the texts are masked, and every document stays;
5. packing: texts become sequences in length buckets and batches.

All stages but the last return the columns that they got.
"""

from pyspark.sql import DataFrame, SparkSession

from logmill.llm.decontamination import without_leaks
from logmill.llm.near_duplicates import near_duplicate_groups
from logmill.llm.packing import pack_sequences
from logmill.llm.quality_classifier import fit_quality_model, good_documents
from logmill.llm.secrets import mask_secrets
from logmill.llm.tables import read_corpus, store


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` texts at a time to Python, so that long ones don't fill an executor's memory.

    Holds for the rest of the session.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.7; null and empty texts are scored too."""
    small_batches(spark)
    model = fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return good_documents(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its runs of five words.

    Rows without a ``doc_id`` are not compared, and all of them stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_duplicate_groups(named).where("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id IS NULL"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return without_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of all texts with their length bucket and batch."""
    return pack_sequences(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unleaked),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
