"""Session helpers: a tuned SparkSession, a shared scratch folder and size checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logmill", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    All log times are handled as UTC instants, adaptive execution re-plans
    joins and shuffle partition counts at run time, and skewed join
    partitions are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    On a cluster this is ``spark.checkpoint.dir`` (a folder every executor
    can reach).  Where it is unset, a new folder below the warehouse, which
    executors share as well, is registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/logmill-scratch-{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the scratch root for one job's output."""
    return f"{scratch_root(spark)}/logmill-{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch root and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes Spark repeat the work above this point.
    """
    path = new_output_dir(df.sparkSession, name)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
