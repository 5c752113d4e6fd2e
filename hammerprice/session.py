"""Spark session settings and the shared working folder.

Jobs keep their intermediate state (checkpoints, the model store, stream
checkpoints, stored tables written by a run) under one shared folder. On a
cluster that is the folder named by ``spark.checkpoint.dir``; a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hammerprice") -> SparkSession:
    """A session with adaptive execution and skew-join splitting on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(master: str) -> bool:
    """Whether driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored state.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset in a
    local run, a new folder is made and registered as the checkpoint folder; on
    a cluster, executors could not share such a folder.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.getCheckpointDir():
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not is_local(sc.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="hammerprice-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a DataFrame once to a new table in the shared folder and read it back.

    Cuts the lineage so later uses neither recompute nor re-plan the rows
    (a retried task re-reads the table instead of rerunning the plan).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A table of a few rows, or none. From Arrow, it needs no Python on the executors."""
    columns = list(zip(*rows)) or [[] for _ in schema]
    return spark.createDataFrame(pa.table(dict(zip(schema.fieldNames(), columns))), schema)
