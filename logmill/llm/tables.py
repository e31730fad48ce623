"""Reading the corpus tables and keeping intermediate results in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmill.session import new_output_dir, store

__all__ = ["Scratch", "read_corpus", "store"]


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``labels``, ``benchmark``) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one job, which are deleted when later steps no longer need them.

    Shuffle files of a step are freed as soon as its table is written.
    """

    FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
        """Write ``df`` to a new folder and read it back; ``instead_of`` is a table of this job to delete then."""
        path, before = new_output_dir(self.spark, name), self.spark.conf.get(self.FREE_SHUFFLES)
        self.spark.conf.set(self.FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(self.FREE_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(stored)] = stored, path
        if instead_of is not None:
            self.drop(instead_of)
        return stored

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``store`` returned."""
        _, path = self.made.pop(id(table))
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
