"""Reading the raw rate datasets and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FOREX_SCHEMA = StructType(
    [
        StructField("currency", StringType()),
        StructField("currency_name", StringType()),
        StructField("date", StringType()),
        StructField("exchange_rate", DoubleType()),
    ]
)
"""Raw rate dataset: one untyped observation per row."""

DELIVERY_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("loaded_at", TimestampType()),
        *FOREX_SCHEMA.fields,
    ]
)
"""Later incremental deliveries: raw rows tagged with their batch."""

REPORT_DAYS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("as_of", DateType()),
        StructField("requested_at", TimestampType()),
    ]
)
"""Requested runs of the daily ranking."""


def read_dataset(spark: SparkSession, path: str, format: str = "parquet", schema: StructType | None = None,
                 **options: str) -> DataFrame:
    """Load a dataset file or folder.

    With a schema the columns are read as declared, without it they are
    inferred (for CSV through ``header`` and ``inferSchema``). The read is
    distributed: executors read the files, no row passes through the driver.
    """
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_forex(spark: SparkSession, path: str) -> DataFrame:
    """The raw rate dataset with its declared schema."""
    return read_dataset(spark, path, "parquet", FOREX_SCHEMA)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The incremental deliveries with their declared schema."""
    return read_dataset(spark, path, "parquet", DELIVERY_SCHEMA)


def read_report_days(spark: SparkSession, path: str) -> DataFrame:
    """The calendar of requested daily-ranking runs."""
    return read_dataset(spark, path, "parquet", REPORT_DAYS_SCHEMA)


def scan_table(spark: SparkSession, name: str, jdbc: dict | None = None) -> DataFrame:
    """Read a stored table from the catalog, or from a database when ``jdbc`` options are given.

    For large database tables pass ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` in ``jdbc`` so that the read is split.
    """
    if jdbc is None:
        return spark.table(name)
    return spark.read.format("jdbc").options(dbtable=name, **jdbc).load()


def dataset_path(data_dir: str, table: str) -> str:
    """Path of one table of a dataset folder holding one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
