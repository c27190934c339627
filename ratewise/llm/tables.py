"""Intermediate tables that later steps read more than once, and columns that only pass through."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The work folder is the one that ``spark.checkpoint.dir`` names, so a lost
    executor costs no recomputation of what lies before. Parquet keeps the
    columns compressed and gives the planner the table's real size, so a join
    broadcasts it only if it is small.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename all columns but ``used``, so that a job may add columns of any name.

    Also returns a function that gives the columns of the job's result their names
    and order back. Columns that it is told to add follow them; one of ``df`` with the
    same name is replaced.
    """
    kept = {name.lower() for name in used}
    names = [(c if c.lower() in kept else f"own column {i}", c) for i, c in enumerate(df.columns)]

    def back(result: DataFrame, *added: str) -> DataFrame:
        new = {name.lower() for name in added}
        return result.select(*(F.col(f"`{here}`").alias(c) for here, c in names if c.lower() not in new), *added)

    return df.toDF(*(here for here, _ in names)), back
