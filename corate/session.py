"""Session helpers: the shared checkpoint folder and per-run output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results, which all executors must share.

    This is ``spark.checkpoint.dir``, or the folder set on the context.  If
    neither is set, it is a folder beneath the SQL warehouse, which a cluster
    shares already.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        path = sc.getCheckpointDir()
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, beneath the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corate-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet beneath the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once (an RDD checkpoint recomputes it to write it) and stores it
    column-wise.  Use it where an intermediate result is read by several
    branches of a plan or must stay fixed if an executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
