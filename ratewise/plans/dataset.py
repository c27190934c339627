"""Every job and report run against one dataset folder.

A dataset folder holds one Parquet table per name: ``forex`` (the raw rate
dataset), ``rate_deliveries`` (later incremental batches) and ``report_days``
(requested runs of the daily ranking). Each function here takes a session and
that folder and returns the job's result as a DataFrame. Jobs that store
tables or publish files write them to a fresh folder under the session's work
root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import approx, deliveries, history, model, profile, revisions, series, versions, volatility
from ratewise.plans import jobs, reports
from ratewise.session import new_work_dir, store
from ratewise.sources import raw as raw_io

AS_OF = _dt.date(2026, 7, 1)
"""Cutoff used by the as-of views when run over a whole dataset: the start of the last reporting half-year."""


def _forex(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_io.read_forex(spark, raw_io.dataset_path(data_dir, "forex"))


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.exchange_rates(_forex(spark, data_dir))


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_io.read_deliveries(spark, raw_io.dataset_path(data_dir, "rate_deliveries"))


def _report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_io.read_report_days(spark, raw_io.dataset_path(data_dir, "report_days"))


# Modelled tables


def exchange_rates_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir)


def currency_metadata_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.currency_metadata(_forex(spark, data_dir))


# Streak stages


def rise_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rise_flags(_rates(spark, data_dir))


def streak_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.streak_flags(_rates(spark, data_dir))


def streak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.streak_groups(_rates(spark, data_dir))


def streak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.streak_segments(_rates(spark, data_dir))


def streak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.streak_periods(_rates(spark, data_dir))


def longest_streak_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.longest_streak_per_symbol(_rates(spark, data_dir))


def streak_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.streak_length_distribution(_rates(spark, data_dir))


def streak_calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.streak_calendar_heatmap(_rates(spark, data_dir))


def current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_streaks(_rates(spark, data_dir), AS_OF)


# Momentum


def momentum_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.momentum_metrics(_rates(spark, data_dir))


def momentum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.momentum_report(_rates(spark, data_dir))


def momentum_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.momentum_report_as_of(_rates(spark, data_dir), AS_OF)


def momentum_leaders_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.momentum_leaders_with_ties(_rates(spark, data_dir))


def yearly_momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_momentum_ranks(_rates(spark, data_dir))


# Volatility


def monthly_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.monthly_ranges(_rates(spark, data_dir))


def high_range_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.high_range_months(volatility.monthly_ranges(_rates(spark, data_dir)))


def volatility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volatility_metrics(_rates(spark, data_dir))


def volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volatility_report(_rates(spark, data_dir))


def volatility_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volatility_report_as_of(_rates(spark, data_dir), AS_OF)


def volatility_leaders_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volatility_leaders_with_ties(_rates(spark, data_dir))


def yearly_volatility_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.yearly_volatility_ranks(volatility.monthly_ranges(_rates(spark, data_dir)))


def peak_range_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.peak_range_month(volatility.monthly_ranges(_rates(spark, data_dir)))


def turbulent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.turbulent_months(volatility.monthly_ranges(_rates(spark, data_dir)))


def monthly_range_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.monthly_range_top(volatility.monthly_ranges(_rates(spark, data_dir)), 5)


def high_month_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility.high_month_threshold_sweep(volatility.monthly_ranges(_rates(spark, data_dir)))


def currency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.currency_scorecard(_rates(spark, data_dir))


# Daily ranking


def gain_today_and_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gain_today_and_prior(_rates(spark, data_dir))


def daily_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_rank_report(_rates(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_movers(_rates(spark, data_dir))


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_stability(_rates(spark, data_dir), _report_days(spark, data_dir))


def daily_rank_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_rank_backfill(spark, _rates(spark, data_dir), _report_days(spark, data_dir),
                                    new_work_dir(spark, "backfill"))


def top10_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.top10_presence(daily_rank_backfill(spark, data_dir))


# Profiles and per-observation measures


def forex_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.forex_quality_summary(_forex(spark, data_dir))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_observations(_rates(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.series_coverage(_rates(spark, data_dir))


def daily_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_feed_coverage(_rates(spark, data_dir))


def currency_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.currency_name_history(_forex(spark, data_dir))


def currency_latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.currency_latest_name(_forex(spark, data_dir))


def intraday_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.intraday_daily_summary(_forex(spark, data_dir))


def rate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_returns(_rates(spark, data_dir))


def rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_jumps(_rates(spark, data_dir))


def series_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.series_newest_first(_rates(spark, data_dir))


def rates_as_of_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rates_as_of_report_days(_rates(spark, data_dir), _report_days(spark, data_dir))


def quarantine_bad_forex_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine_forex(spark, raw_io.dataset_path(data_dir, "forex"), new_work_dir(spark, "quarantine"))


# Clean daily series


def clean_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_daily_rates(_forex(spark, data_dir))


def redenomination_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.redenomination_adjusted_rates(_forex(spark, data_dir))


def rebase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rebase_rates(_forex(spark, data_dir))


def currency_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.currency_risk_profile(redenomination_adjusted_rates(spark, data_dir))


def momentum_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    adjusted = store(redenomination_adjusted_rates(spark, data_dir))  # read several times
    return history.momentum_follow_through(adjusted, reports.yearly_momentum_ranks(adjusted))


# Approximate statistics


def approx_distinct_symbols_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_symbols_by_month(_rates(spark, data_dir))


def approx_streak_gain_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.streak_gain_percentiles(series.streak_segments(_rates(spark, data_dir)))


def approx_monthly_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.monthly_range_quantiles(volatility.monthly_ranges(_rates(spark, data_dir)))


def approx_rows_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.rows_per_currency(_forex(spark, data_dir))


# Deliveries


def _latest_rates(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """The two inputs of the latest-rates table and a new place to keep it."""
    inputs = (raw_io.dataset_path(data_dir, name) for name in ("forex", "rate_deliveries"))
    return *inputs, new_work_dir(spark, "latest")


def upsert_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.upsert_latest_rates(spark, *_latest_rates(spark, data_dir))


def withdraw_delivery_batch(spark: SparkSession, data_dir: str, batch_id: int = 40) -> DataFrame:
    """The latest-rates table after one batch was loaded and taken back."""
    places = _latest_rates(spark, data_dir)
    jobs.upsert_latest_rates(spark, *places)
    return jobs.withdraw_delivery_batch(spark, *places, batch_id)


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate ever held for a currency and date, with the span of time in which it was current."""
    delivered = _deliveries(spark, data_dir)
    return versions.rate_versions(deliveries.typed_with_batch(_forex(spark, data_dir), delivered), delivered)


def ranking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten of each requested run, as known when it was requested and as known after all deliveries."""
    return revisions.ranking_revisions(
        rate_version_history(spark, data_dir), _deliveries(spark, data_dir), _report_days(spark, data_dir))


def restated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = model.deliveries_as_rates(_deliveries(spark, data_dir), keep_batch=True)
    return deliveries.restated_rates(_rates(spark, data_dir), delivered)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_lateness(_deliveries(spark, data_dir))


def apply_rate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.apply_rate_deliveries(
        spark,
        raw_io.dataset_path(data_dir, "forex"),
        raw_io.dataset_path(data_dir, "rate_deliveries"),
        new_work_dir(spark, "rates"),
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.nightly_refresh(
        spark,
        raw_io.dataset_path(data_dir, "forex"),
        raw_io.dataset_path(data_dir, "rate_deliveries"),
        new_work_dir(spark, "nightly"),
    )


# Loading and publishing


def ingest_forex(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_forex(spark, raw_io.dataset_path(data_dir, "forex"), new_work_dir(spark, "ingest"))


def create_rate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.create_rate_tables(spark, raw_io.dataset_path(data_dir, "forex"), new_work_dir(spark, "tables"))


def stored_rates_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dataset, then run all reports over the stored rates."""
    warehouse = new_work_dir(spark, "ingest")
    jobs.ingest_forex(spark, raw_io.dataset_path(data_dir, "forex"), warehouse)
    return jobs.stored_rates_reports(spark, warehouse)


def rebuild_currency_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.rebuild_currency_metadata(spark, raw_io.dataset_path(data_dir, "forex"),
                                          new_work_dir(spark, "metadata"))


def snapshot_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.snapshot_raw_csv(spark, raw_io.dataset_path(data_dir, "forex"), new_work_dir(spark, "snapshot"))


def daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_export(_rates(spark, data_dir), new_work_dir(spark, "export"))


def export_momentum_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_report(reports.momentum_report(_rates(spark, data_dir)), new_work_dir(spark, "export"),
                              "momentum.csv")


def export_volatility_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_report(reports.volatility_report(_rates(spark, data_dir)), new_work_dir(spark, "export"),
                              "volatility.csv")

