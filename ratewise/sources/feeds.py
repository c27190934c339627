"""Rate feeds whose fields are renamed, retyped or added over time.

Each JSON record is read as a variant, so no schema has to hold for all files. A list
of names says where a value may stand. A record that has none of them stops the
load, so a field with a new name is noticed instead of giving NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import model

FEED_NAMES = {
    "batch_id": ["batch_id"],
    "currency": ["currency", "symbol"],
    "currency_name": ["currency_name"],
    "date": ["date"],
    "exchange_rate": ["exchange_rate", "rate"],
}
"""Names that each field of a rate record may have."""

_TYPES = {"batch_id": "bigint", "exchange_rate": "double"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON records, one on each line, as variants in the column ``record``; a broken line stops the job."""
    return spark.read.option("mode", "FAILFAST").option("singleVariantColumn", "record").json(path)


def _name_used(fields: Column, names: Sequence[str]) -> Column:
    """The first of ``names`` that has a value in a record, else the first that is there, else NULL."""
    filled = [F.when(F.try_element_at(fields, F.lit(n)).cast("string").isNotNull(), F.lit(n)) for n in names]
    return F.coalesce(*filled, *(F.when(F.map_contains_key(fields, n), F.lit(n)) for n in names))


def rates_from_records(records: DataFrame, names: Mapping[str, Sequence[str]] = FEED_NAMES) -> DataFrame:
    """Typed rates from records of any shape, one row for each record.

    ``records`` has the variant column ``record``, an object. Dates and rates are
    checked as in ``model.exchange_rates``; numbers may be given as text. Fields that
    serve no column are listed in ``other_fields`` as ``name=value``, sorted by name. So
    is a second name of a field whose first one has a value.
    """
    fields = records.select(F.col("record").cast("map<string,variant>").alias("fields"))
    used = fields.select("fields", F.struct(*(_name_used(F.col("fields"), n).alias(c) for c, n in names.items())).alias("used"))
    complete = F.lit(True)
    for c, n in names.items():
        lacking = F.raise_error(F.concat(F.lit(f"a record has no field {' or '.join(n)}: "), F.array_join(F.map_keys("fields"), ", ")))
        complete = F.when(F.col("used")[c].isNull(), lacking).otherwise(complete)
    value = {c: F.try_element_at("fields", F.col("used")[c]).cast("string").cast(_TYPES.get(c, "string")) for c in names}
    others = F.array_except(F.array_sort(F.map_keys("fields")), F.array(*(F.col("used")[c] for c in names)))
    others = F.transform(others, lambda k: F.concat(k, F.lit("="), F.coalesce(F.try_element_at("fields", k).cast("string"), F.lit("null"))))
    key = F.struct(value["batch_id"].alias("batch_id"), value["currency"].alias("currency_symbol"),
                   value["currency_name"].alias("currency_name"), others.alias("other_fields"))
    raw = used.where(complete).select(key.alias("currency"), value["date"].alias("date"), value["exchange_rate"].alias("exchange_rate"))
    typed = model.exchange_rates(raw).withColumnRenamed("currency_symbol", "key")
    return typed.select("key.batch_id", "key.currency_symbol", "key.currency_name", "rate_date", "exchange_rate", "key.other_fields")
