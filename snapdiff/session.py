"""Where jobs keep their intermediate and output files.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can read it and a lost executor
loses nothing. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="snapdiff-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "snapdiff-runs", job, uuid.uuid4().hex)


def table_path(folder: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and continue from the copy.

    Used where a plan would otherwise be recomputed or grow without bound
    (iterations, multi-pass jobs). The copy survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
