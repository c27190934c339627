"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_CONF = {
    # Errors on bad casts, overflow and division by zero instead of silent NULLs.
    "spark.sql.ansi.enabled": "true",
    # Dates are calendar dates; timestamps are compared in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at run time: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs assume; returns the same session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir``, which on a cluster names shared
    storage; a cluster without that setting is refused. Only in local mode is a
    folder under the SQL warehouse chosen instead and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the reliable checkpoint folder.

    Used before a result is read more than once (a size check, then ranking),
    so that the expensive plan below runs once and a lost executor does not
    recompute it from the start.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``df`` written as a table to a new folder under the work root, and read from there.

    Like ``materialize`` for tables about as large as the input: by column and
    compressed they take a small part of a checkpoint's disk space.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


TASK_BYTES = 8 << 20
"""Size of the input files whose rows one task sorts at a time; about a million rates in Parquet."""


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys``, into more tasks the larger the files it is read from.

    The session's number of shuffle partitions is fixed, so with it the rows and the
    memory of one task would grow with the table. Small input keeps that number.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    tasks = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths) // TASK_BYTES
    return df.repartition(tasks, *keys) if tasks > spark.sparkContext.defaultParallelism else df.repartition(*keys)
