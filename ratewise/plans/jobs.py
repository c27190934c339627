"""Jobs that load, store and publish: each reads its inputs, writes tables or files, and returns its rows.

Stored tables are Parquet folders under a warehouse folder given by the
caller. Every job can be rerun after a stop and ends in the same state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ratewise.operators import deliveries, model
from ratewise.operators.momentum import as_of_column
from ratewise.plans import reports
from ratewise.sources import loads, sinks
from ratewise.sources import raw as raw_io

FOREX_TABLE = "forex"
METADATA_TABLE = "currency_metadata"
RATES_TABLE = "exchange_rates"
LEDGER_TABLE = "applied_batches"
QUARANTINE_TABLE = "quarantine"
LATEST_TABLE = "latest_rates"
LATEST_BATCHES_TABLE = "latest_rates_batches"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _fail_on_invalid(raw: DataFrame) -> None:
    """Raise if any raw row would stop the typed load (bad date text or out-of-range rate)."""
    reason = model.quarantine_reason(raw)
    bad = raw.select(reason.alias("r")).where(F.col("r").isin("bad_date", "bad_rate")).limit(1).collect()
    if bad:
        raise ValueError(f"raw dataset holds a row that cannot be typed ({bad[0].r})")


def ingest_forex(spark: SparkSession, raw_path: str, warehouse: str, format: str = "parquet") -> DataFrame:
    """Load the raw dataset and rebuild the raw, currency metadata and exchange rates tables.

    Bad input fails the job before anything is written. All three tables are
    replaced together (see ``sources.loads``). Returns the typed rates.
    """
    raw = raw_io.read_dataset(spark, raw_path, format, raw_io.FOREX_SCHEMA)
    _fail_on_invalid(raw)
    with loads.new_load(spark, warehouse) as load:
        sinks.replace_table(raw, table_path(load, FOREX_TABLE))
        stored = raw_io.read_forex(spark, table_path(load, FOREX_TABLE))
        sinks.replace_table(model.currency_metadata(stored), table_path(load, METADATA_TABLE))
        sinks.replace_table(model.exchange_rates(stored), table_path(load, RATES_TABLE))
    return loads.stored_table(spark, warehouse, RATES_TABLE)


def create_rate_tables(spark: SparkSession, raw_path: str, warehouse: str) -> DataFrame:
    """First-time set-up of the currency metadata and exchange rates tables; returns the typed rates.

    Fails if either table exists already, and then leaves it as it is. Bad input
    leaves neither table behind.
    """
    for name in (METADATA_TABLE, RATES_TABLE):
        if loads.path_exists(spark, table_path(warehouse, name)) or loads.find_table(spark, warehouse, name) is not None:
            raise FileExistsError(f"{warehouse} holds a table {name} already")
    raw = raw_io.read_forex(spark, raw_path)
    _fail_on_invalid(raw)
    with loads.new_load(spark, warehouse) as load:
        sinks.create_table_as(model.currency_metadata(raw), table_path(load, METADATA_TABLE))
        sinks.create_table_as(model.exchange_rates(raw), table_path(load, RATES_TABLE))
    return loads.stored_table(spark, warehouse, RATES_TABLE)


def stored_rates_reports(spark: SparkSession, warehouse: str, as_of=None) -> DataFrame:
    """The three reports over the stored exchange rates table, without reading the raw data."""
    return reports.all_reports(loads.stored_table(spark, warehouse, RATES_TABLE), as_of)


def rebuild_currency_metadata(spark: SparkSession, raw_path: str, warehouse: str) -> DataFrame:
    """Replace only the currency metadata table from a reloaded raw dataset."""
    with loads.new_load(spark, warehouse) as load:
        sinks.replace_table(model.currency_metadata(raw_io.read_forex(spark, raw_path)), table_path(load, METADATA_TABLE))
    return loads.stored_table(spark, warehouse, METADATA_TABLE)


def quarantine_forex(spark: SparkSession, raw_path: str, warehouse: str) -> DataFrame:
    """Load the loadable raw rows as typed rates and keep the others apart with a reason."""
    good, bad = model.split_quarantine(raw_io.read_forex(spark, raw_path))
    with loads.new_load(spark, warehouse) as load:
        sinks.replace_table(bad, table_path(load, QUARANTINE_TABLE))
        sinks.replace_table(good, table_path(load, RATES_TABLE))
    return loads.stored_table(spark, warehouse, QUARANTINE_TABLE)


def _keep_latest(spark: SparkSession, warehouse: str, rates: DataFrame, batches: DataFrame) -> DataFrame:
    """Replace the latest-rates table and the list of batches it has seen, both together."""
    with loads.new_load(spark, warehouse) as load:
        sinks.replace_table(rates, table_path(load, LATEST_TABLE))
        sinks.replace_table(batches, table_path(load, LATEST_BATCHES_TABLE))
    return loads.stored_table(spark, warehouse, LATEST_TABLE)


def upsert_latest_rates(spark: SparkSession, forex_path: str, deliveries_path: str, warehouse: str) -> DataFrame:
    """Merge the batches not seen yet into the kept table of one rate per currency and date.

    The initial dataset is batch 0. The highest batch of a key wins, so the order
    of loading does not matter. Returns the table.
    """
    delivered = raw_io.read_deliveries(spark, deliveries_path)
    kept = loads.find_table(spark, warehouse, LATEST_TABLE)
    if kept is None:
        seen = spark.range(1).select(F.col("id").alias("batch_id"), F.lit(False).alias("withdrawn"))
        rows = deliveries.typed_with_batch(raw_io.read_forex(spark, forex_path), delivered)
    else:
        seen = loads.stored_table(spark, warehouse, LATEST_BATCHES_TABLE)
        delivered = delivered.join(seen, "batch_id", "left_anti")
        if delivered.isEmpty():
            return kept
        rows = kept.unionByName(model.deliveries_as_rates(delivered, keep_batch=True))
    new = delivered.select("batch_id", F.lit(False).alias("withdrawn")).distinct()
    return _keep_latest(spark, warehouse, deliveries.latest_rates(rows), seen.unionByName(new))


def withdraw_delivery_batch(spark: SparkSession, forex_path: str, deliveries_path: str, warehouse: str, batch_id: int
                            ) -> DataFrame:
    """Take one delivery batch back out of the kept latest-rates table; later loads do not bring it back.

    Only keys whose rate came from the batch are worked out anew, from the other
    batches seen so far. Returns the table.
    """
    kept = loads.stored_table(spark, warehouse, LATEST_TABLE)
    seen = loads.stored_table(spark, warehouse, LATEST_BATCHES_TABLE)
    withdrawn = spark.range(batch_id, batch_id + 1).select(F.col("id").alias("batch_id"), F.lit(True).alias("withdrawn"))
    seen = seen.where(F.col("batch_id") != batch_id).unionByName(withdrawn)
    affected = kept.where(F.col("batch_id") == batch_id).select("currency_symbol", "rate_date")
    delivered = raw_io.read_deliveries(spark, deliveries_path).join(seen.where("NOT withdrawn"), "batch_id", "left_semi")
    history = deliveries.typed_with_batch(raw_io.read_forex(spark, forex_path), delivered)
    restored = deliveries.latest_rates(history.join(affected, ["currency_symbol", "rate_date"], "left_semi"))
    others = kept.where(F.col("batch_id") != batch_id)
    return _keep_latest(spark, warehouse, others.unionByName(restored), seen)


def load_to_database(spark: SparkSession, raw_path: str, jdbc: dict) -> None:
    """Write the raw table and both modelled tables into a relational database, replacing them there.

    ``jdbc`` holds the connection options (``url``, ``user``, ``password``,
    ``driver``); the rows are written by the executors in parallel.
    """
    raw = raw_io.read_forex(spark, raw_path)
    _fail_on_invalid(raw)
    sinks.replace_table(raw, FOREX_TABLE, jdbc)
    sinks.replace_table(model.currency_metadata(raw), METADATA_TABLE, jdbc)
    sinks.replace_table(model.exchange_rates(raw), RATES_TABLE, jdbc)


def snapshot_raw_csv(spark: SparkSession, raw_path: str, target: str) -> DataFrame:
    """Copy the raw dataset to ``target`` as CSV files with a header; returns the rows read back."""
    sinks.snapshot_raw(raw_io.read_forex(spark, raw_path), target)
    return sinks.read_csv(spark, target, raw_io.FOREX_SCHEMA)


def export_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a report as one CSV file ``folder/name`` and return the rows as written."""
    path = sinks.publish_report(report, folder, name)
    return sinks.read_csv(report.sparkSession, path, report.schema, sinks.CSV_NULL)


def daily_export(rates: DataFrame, folder: str, as_of=None) -> DataFrame:
    """Compute the daily ranking and publish it as ``folder/daily.csv``."""
    return export_report(reports.daily_rank_report(rates, as_of), folder, "daily.csv")


_LEDGER_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("applied_at", TimestampType())])


def _applied(spark: SparkSession, warehouse: str) -> set[int]:
    path = table_path(warehouse, LEDGER_TABLE)
    if not loads.path_exists(spark, path):
        return set()
    return {r.batch_id for r in spark.read.schema(_LEDGER_SCHEMA).parquet(path).select("batch_id").collect()}


def _record(spark: SparkSession, warehouse: str, batches: list[int]) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(b, now) for b in batches], _LEDGER_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(table_path(warehouse, LEDGER_TABLE))


def read_applied_rates(spark: SparkSession, warehouse: str, batches: DataFrame | None = None) -> DataFrame:
    """The typed rates table: every batch recorded as applied (and in ``batches``, if given), batch tag dropped."""
    table = spark.read.parquet(table_path(warehouse, RATES_TABLE)).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(table_path(warehouse, LEDGER_TABLE))
    for kept in (ledger, batches):
        table = table if kept is None else table.join(kept.select("batch_id"), "batch_id", "left_semi")
    return table.drop("batch_id")


def apply_rate_deliveries(spark: SparkSession, forex_path: str, deliveries_path: str, warehouse: str,
                          loaded_before=None) -> DataFrame:
    """Append each pending delivery batch to the typed rates table once, in batch order.

    The table is partitioned by batch (the initial dataset is batch 0). A batch
    is written into its own partition, replacing any partial copy a stopped run
    left behind, and only then recorded in the ledger; readers see recorded
    batches only, so a batch is applied wholly or not at all. Pending batches
    are validated together; those before the first invalid batch are applied in
    one write, and the job then fails, leaving later batches waiting.
    ``loaded_before`` (a timestamp) limits the run and its result to batches loaded earlier.
    """
    table = table_path(warehouse, RATES_TABLE)
    applied = _applied(spark, warehouse)
    if 0 not in applied:
        base = model.exchange_rates(raw_io.read_forex(spark, forex_path)).withColumn("batch_id", F.lit(0).cast("bigint"))
        base.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)
        _record(spark, warehouse, [0])
    delivered = raw_io.read_deliveries(spark, deliveries_path)
    if loaded_before is not None:
        delivered = delivered.where(F.col("loaded_at") < loaded_before)
    loaded = delivered.select("batch_id").distinct().union(spark.range(1))
    if applied:
        delivered = delivered.where(~F.col("batch_id").isin(sorted(applied)))
    status = (
        delivered.groupBy("batch_id")
        .agg(F.count_if(model.quarantine_reason(delivered).isin("bad_date", "bad_rate")).alias("bad"))
        .collect()
    )
    pending = sorted((r.batch_id, r.bad) for r in status)
    first_bad = next((b for b, bad in pending if bad > 0), None)
    ready = [b for b, _ in pending if first_bad is None or b < first_bad]
    if ready:
        batch = delivered.where(F.col("batch_id").isin(ready))
        typed = model.deliveries_as_rates(batch, keep_batch=True)
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)
        _record(spark, warehouse, ready)
    if first_bad is not None:
        raise ValueError(f"delivery batch {first_bad} holds a row that cannot be typed; later batches wait")
    return read_applied_rates(spark, warehouse, loaded)


def end_of_day(as_of) -> object:
    """The first instant after ``as_of`` in UTC, as a timestamp column."""
    return F.to_timestamp(F.date_add(as_of_column(as_of), 1))


def nightly_refresh(spark: SparkSession, forex_path: str, deliveries_path: str, warehouse: str, as_of=None
                    ) -> DataFrame:
    """Apply the batches loaded by the end of ``as_of``, rebuild the three reports and publish daily.csv."""
    rates = apply_rate_deliveries(spark, forex_path, deliveries_path, warehouse, loaded_before=end_of_day(as_of))
    sinks.replace_table(reports.momentum_report(rates), table_path(warehouse, "momentum_report"))
    sinks.replace_table(reports.volatility_report(rates), table_path(warehouse, "volatility_report"))
    daily = reports.daily_rank_report(rates, as_of)
    sinks.replace_table(daily, table_path(warehouse, "daily_rank_report"))
    return export_report(spark.read.parquet(table_path(warehouse, "daily_rank_report")).orderBy(
        "avg_cons_perc_change_rank", "currency_symbol"), warehouse, "daily.csv")


def daily_rank_backfill(spark: SparkSession, rates: DataFrame, report_days: DataFrame, warehouse: str
                        ) -> DataFrame:
    """The daily ranking for every distinct requested date, kept side by side under ``as_of``.

    All dates are computed in one sweep (see ``daily_rank_many``) and written
    as one partition per date. Dates whose partition already exists are
    skipped, so a rerun after a stop only computes what is missing.
    """
    from ratewise.operators import momentum, series

    path = table_path(warehouse, "daily_rank_backfill")
    wanted = report_days.select("as_of").distinct()
    missing = wanted
    if loads.path_exists(spark, path):
        done = spark.read.parquet(path).select(F.col("as_of").cast("date").alias("as_of")).distinct()
        missing = wanted.join(done, "as_of", "left_anti")
    if not missing.isEmpty():
        result = momentum.daily_rank_many(series.streak_days(rates), missing)
        result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
    out = spark.read.parquet(path).join(F.broadcast(wanted), "as_of", "left_semi")
    return out.select(
        F.col("as_of").cast("date"),
        "currency_symbol",
        "avg_cons_perc_change",
        "avg_cons_perc_change_rank",
        "avg_cons_perc_change_rank_yesterday",
    )


def top10_presence(backfill: DataFrame) -> DataFrame:
    """How often each currency was in the daily top ten, its best rank, and its first and last date there."""
    return backfill.groupBy("currency_symbol").agg(
        F.count_distinct("as_of").cast("bigint").alias("days_in_top"),
        F.min("avg_cons_perc_change_rank").cast("bigint").alias("best_rank"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
    )
