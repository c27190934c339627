"""Plain-SQL statements (DuckDB dialect) of what the dataset queries return.

Each statement restates one query that plain SQL says shortly, over the raw tables
registered as views under their names (``forex``, ``rate_deliveries``,
``report_days``), with windows over whole series and no concern for scale. The
tests run both and compare the results; the Spark plans are the product, these
are the yardstick.
"""

from __future__ import annotations

from ratewise.functions.sqltext import RATES_CTE, exact_ratio, mean_rounded, percent_range
from ratewise.plans.dataset import AS_OF

_AS_OF = f"DATE '{AS_OF.isoformat()}'"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _monthly_cte(rates: str = "rates") -> str:
    return f"""monthly AS (
    SELECT currency_symbol, strftime(rate_date, '%Y-%m') AS rate_month,
           {percent_range("min(exchange_rate)", "max(exchange_rate)")} AS pct_variance
    FROM {rates} GROUP BY 1, 2
)"""

EXCHANGE_RATES_MODEL_SQL = _with(RATES_CTE) + "SELECT * FROM rates"
CURRENCY_METADATA_MODEL_SQL = "SELECT currency AS currency_symbol, currency_name FROM forex"

MONTHLY_RANGES_SQL = _with(RATES_CTE, _monthly_cte()) + "SELECT * FROM monthly"
HIGH_RANGE_MONTHS_SQL = _with(RATES_CTE, _monthly_cte()) + "SELECT * FROM monthly WHERE pct_variance > 10"
PEAK_RANGE_MONTH_SQL = _with(RATES_CTE, _monthly_cte()) + """SELECT currency_symbol, rate_month, pct_variance AS max_monthly_variance
FROM (SELECT *, max(pct_variance) OVER (PARTITION BY currency_symbol) AS peak FROM monthly)
WHERE pct_variance = peak"""
TURBULENT_MONTHS_SQL = _with(RATES_CTE, _monthly_cte()) + """SELECT rate_month, count(*) AS symbols,
       count(*) FILTER (WHERE pct_variance > 10) AS high_symbols, max(pct_variance) AS max_pct_variance
FROM monthly WHERE rate_month IS NOT NULL GROUP BY rate_month"""
MONTHLY_RANGE_TOP5_SQL = _with(RATES_CTE, _monthly_cte()) + """SELECT rate_month, currency_symbol, pct_variance, range_rank
FROM (SELECT *, rank() OVER (PARTITION BY rate_month ORDER BY pct_variance DESC) AS range_rank,
             row_number() OVER (PARTITION BY rate_month ORDER BY pct_variance DESC, currency_symbol ASC NULLS LAST) AS n
      FROM monthly WHERE rate_month IS NOT NULL AND pct_variance IS NOT NULL)
WHERE n <= 5"""
HIGH_MONTH_THRESHOLD_SWEEP_SQL = _with(RATES_CTE, _monthly_cte()) + """SELECT currency_symbol, CAST(t AS INTEGER) AS threshold, count(*) AS months
FROM monthly JOIN (VALUES (5), (10), (25), (50), (100)) AS ts(t) ON pct_variance > t
GROUP BY currency_symbol, t"""
YEARLY_VOLATILITY_RANKS_SQL = _with(RATES_CTE, _monthly_cte()) + """, per AS (
    SELECT CAST(substr(rate_month, 1, 4) AS INTEGER) AS rate_year, currency_symbol,
           max(pct_variance) AS max_monthly_variance,
           count(*) FILTER (WHERE pct_variance > 10) AS high
    FROM monthly WHERE rate_month IS NOT NULL GROUP BY 1, 2
)
SELECT rate_year, currency_symbol, max_monthly_variance,
       rank() OVER (PARTITION BY rate_year ORDER BY max_monthly_variance DESC NULLS FIRST) AS max_variance_rank,
       CASE WHEN high > 0 THEN high END AS high_variance_months,
       CASE WHEN high > 0 THEN rank() OVER (PARTITION BY rate_year ORDER BY (high > 0) DESC, high DESC) END
           AS high_months_rank
FROM per"""

DUPLICATE_OBSERVATIONS_SQL = _with(RATES_CTE) + """SELECT currency_symbol, rate_date, count(*) AS rows,
       count(DISTINCT exchange_rate) AS distinct_rates, min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM rates GROUP BY 1, 2 HAVING count(*) > 1"""
SERIES_COVERAGE_SQL = _with(RATES_CTE) + """SELECT currency_symbol, count(*) AS rows, count(DISTINCT rate_date) AS days,
       min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(*) FILTER (WHERE exchange_rate IS NULL) AS null_rates
FROM rates GROUP BY 1"""
DAILY_FEED_COVERAGE_SQL = _with(RATES_CTE) + """SELECT rate_date, count(*) AS rows, count(DISTINCT currency_symbol) AS symbols,
       count(*) FILTER (WHERE exchange_rate IS NULL) AS null_rates
FROM rates WHERE rate_date IS NOT NULL GROUP BY 1"""
CURRENCY_NAME_HISTORY_SQL = """SELECT currency AS currency_symbol, currency_name,
       min(CAST(substr(trim(date), 1, 10) AS DATE)) AS first_date,
       max(CAST(substr(trim(date), 1, 10) AS DATE)) AS last_date, count(*) AS rows
FROM forex WHERE currency IS NOT NULL AND currency_name IS NOT NULL GROUP BY 1, 2"""
CURRENCY_LATEST_NAME_SQL = """WITH named AS (
    SELECT currency, currency_name, CAST(substr(trim(date), 1, 10) AS DATE) AS d FROM forex
    WHERE currency IS NOT NULL AND currency_name IS NOT NULL AND date IS NOT NULL
), latest AS (SELECT currency, max(d) AS latest_date, count(DISTINCT currency_name) AS name_count FROM named GROUP BY 1)
SELECT l.currency AS currency_symbol,
       (SELECT min(n.currency_name) FROM named n WHERE n.currency = l.currency AND n.d = l.latest_date)
           AS currency_name,
       l.latest_date, l.name_count
FROM latest l"""
INTRADAY_DAILY_SUMMARY_SQL = """WITH t AS (
    SELECT currency AS currency_symbol, CAST(substr(trim(date), 1, 10) AS DATE) AS rate_date,
           coalesce(nullif(trim(substr(trim(date), 12)), ''), '00:00:00') AS tod,
           CAST(exchange_rate AS DECIMAL(20,10)) AS exchange_rate
    FROM forex WHERE exchange_rate IS NOT NULL
), marked AS (
    SELECT *, min(tod) OVER (PARTITION BY currency_symbol, rate_date) AS first_tod,
              max(tod) OVER (PARTITION BY currency_symbol, rate_date) AS last_tod
    FROM t
)
SELECT currency_symbol, rate_date, count(*) AS quotes,
       min(exchange_rate) FILTER (WHERE tod = first_tod) AS first_rate,
       min(exchange_rate) FILTER (WHERE tod = last_tod) AS last_rate,
       min(exchange_rate) AS low_rate, max(exchange_rate) AS high_rate
FROM marked GROUP BY 1, 2 HAVING count(*) >= 2"""
RATE_RETURNS_SQL = _with(RATES_CTE) + f""", ordered AS (
    SELECT currency_symbol, rate_date, exchange_rate,
           lag(exchange_rate) OVER w AS previous_rate, lag(rate_date) OVER w AS previous_date
    FROM rates
    WINDOW w AS (PARTITION BY currency_symbol ORDER BY rate_date ASC NULLS LAST, exchange_rate ASC NULLS LAST)
)
SELECT currency_symbol, rate_date, exchange_rate, previous_rate,
       {exact_ratio("exchange_rate - previous_rate", "previous_rate", 13, times=100)} AS pct_change,
       CAST(rate_date - previous_date AS INTEGER) AS gap_days
FROM ordered"""
SERIES_NEWEST_FIRST_SQL = _with(RATES_CTE) + (
    "SELECT * FROM rates ORDER BY currency_symbol ASC NULLS LAST, rate_date DESC NULLS LAST, "
    "exchange_rate ASC NULLS LAST"
)
RATES_AS_OF_REPORT_DAYS_SQL = _with(RATES_CTE) + """, days AS (
    SELECT currency_symbol, rate_date, max(exchange_rate) AS exchange_rate FROM rates
    WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL AND exchange_rate IS NOT NULL GROUP BY 1, 2
), latest AS (
    SELECT r.run_id, r.as_of, d.currency_symbol, max(d.rate_date) AS rate_date
    FROM report_days r JOIN days d ON d.rate_date <= r.as_of GROUP BY 1, 2, 3
)
SELECT l.run_id, l.as_of, l.currency_symbol, l.rate_date, d.exchange_rate,
       CAST(l.as_of - l.rate_date AS INTEGER) AS days_stale
FROM latest l JOIN days d ON d.currency_symbol = l.currency_symbol AND d.rate_date = l.rate_date"""
FOREX_QUALITY_SUMMARY_SQL = """SELECT count(*) AS rows,
       count(*) FILTER (WHERE currency IS NULL) AS null_currency,
       count(*) FILTER (WHERE currency_name IS NULL) AS null_name,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE exchange_rate IS NULL) AS null_rate,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM forex)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT currency, CAST(substr(trim(date), 1, 10) AS DATE) AS d
            FROM forex WHERE currency IS NOT NULL AND date IS NOT NULL
            GROUP BY 1, 2 HAVING count(DISTINCT exchange_rate) >= 2)) AS conflicting_keys,
       (SELECT count(DISTINCT currency) FROM forex WHERE currency <> upper(trim(currency))) AS irregular_symbols,
       count(*) FILTER (WHERE length(trim(date)) > 10) AS timed_dates
FROM forex"""
QUARANTINE_BAD_FOREX_ROWS_SQL = """SELECT currency, currency_name, date, exchange_rate,
       CASE WHEN date IS NOT NULL AND NOT (regexp_matches(trim(date), '^\\d{4}-\\d{2}-\\d{2}([ T]([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d(\\.\\d+)?)?)?$')
                 AND TRY_CAST(substr(trim(date), 1, 10) AS DATE) IS NOT NULL) THEN 'bad_date'
            WHEN exchange_rate IS NOT NULL AND (isnan(exchange_rate) OR abs(exchange_rate) >= 1e10) THEN 'bad_rate'
            WHEN exchange_rate IS NOT NULL AND CAST(exchange_rate AS DECIMAL(20,10)) <= 0 THEN 'non_positive_rate'
       END AS reason
FROM forex WHERE reason IS NOT NULL"""

_DELIVERED = """delivered AS (
    SELECT batch_id, currency AS currency_symbol, CAST(substr(trim(date), 1, 10) AS DATE) AS rate_date,
           CAST(exchange_rate AS DECIMAL(20,10)) AS exchange_rate, loaded_at
    FROM rate_deliveries
)"""
UPSERT_LATEST_RATES_SQL = _with(RATES_CTE, _DELIVERED) + """, batched AS (
    SELECT currency_symbol, rate_date, exchange_rate, CAST(0 AS BIGINT) AS batch_id FROM rates
    UNION ALL SELECT currency_symbol, rate_date, exchange_rate, batch_id FROM delivered
), top AS (
    SELECT currency_symbol, rate_date, max(batch_id) AS batch_id FROM batched
    WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL GROUP BY 1, 2
)
SELECT t.currency_symbol, t.rate_date, max(b.exchange_rate) AS exchange_rate, t.batch_id
FROM top t JOIN batched b ON b.currency_symbol = t.currency_symbol AND b.rate_date = t.rate_date
     AND b.batch_id = t.batch_id
GROUP BY t.currency_symbol, t.rate_date, t.batch_id"""
RESTATED_RATES_SQL = _with(RATES_CTE, _DELIVERED) + """, fx AS (
    SELECT * FROM rates WHERE currency_symbol IS NOT NULL AND rate_date IS NOT NULL AND exchange_rate IS NOT NULL
), keys AS (
    SELECT currency_symbol, rate_date, min(exchange_rate) AS forex_min_rate, max(exchange_rate) AS forex_max_rate
    FROM fx GROUP BY 1, 2
)
SELECT DISTINCT d.currency_symbol, d.rate_date, d.batch_id, d.exchange_rate AS new_rate, k.forex_min_rate, k.forex_max_rate
FROM delivered d JOIN keys k ON d.currency_symbol = k.currency_symbol AND d.rate_date = k.rate_date
WHERE d.exchange_rate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fx WHERE fx.currency_symbol = d.currency_symbol AND fx.rate_date = d.rate_date
                  AND fx.exchange_rate = d.exchange_rate)"""
DELIVERY_LATENESS_SQL = _with(_DELIVERED) + """SELECT batch_id, max(loaded_at) AS loaded_at, count(*) AS rows,
       count(DISTINCT currency_symbol) AS symbols, count(*) FILTER (WHERE exchange_rate IS NULL) AS null_rates,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - rate_date > 1) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - rate_date) AS INTEGER) AS max_lag_days
FROM delivered GROUP BY batch_id"""
APPLY_RATE_DELIVERIES_SQL = _with(RATES_CTE, _DELIVERED) + (
    "SELECT * FROM rates UNION ALL SELECT currency_symbol, rate_date, exchange_rate FROM delivered"
)

ORACLE_SQL: dict[str, str] = {
    "exchange_rates_model": EXCHANGE_RATES_MODEL_SQL,
    "currency_metadata_model": CURRENCY_METADATA_MODEL_SQL,
    "ingest_forex": EXCHANGE_RATES_MODEL_SQL,
    "rebuild_currency_metadata": CURRENCY_METADATA_MODEL_SQL,
    "snapshot_raw_csv": "SELECT * FROM forex",
    "monthly_ranges": MONTHLY_RANGES_SQL,
    "high_range_months": HIGH_RANGE_MONTHS_SQL,
    "peak_range_month": PEAK_RANGE_MONTH_SQL,
    "turbulent_months": TURBULENT_MONTHS_SQL,
    "monthly_range_top5": MONTHLY_RANGE_TOP5_SQL,
    "high_month_threshold_sweep": HIGH_MONTH_THRESHOLD_SWEEP_SQL,
    "yearly_volatility_ranks": YEARLY_VOLATILITY_RANKS_SQL,
    "duplicate_observations": DUPLICATE_OBSERVATIONS_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "daily_feed_coverage": DAILY_FEED_COVERAGE_SQL,
    "currency_name_history": CURRENCY_NAME_HISTORY_SQL,
    "currency_latest_name": CURRENCY_LATEST_NAME_SQL,
    "intraday_daily_summary": INTRADAY_DAILY_SUMMARY_SQL,
    "rate_returns": RATE_RETURNS_SQL,
    "series_newest_first": SERIES_NEWEST_FIRST_SQL,
    "rates_as_of_report_days": RATES_AS_OF_REPORT_DAYS_SQL,
    "forex_quality_summary": FOREX_QUALITY_SUMMARY_SQL,
    "quarantine_bad_forex_rows": QUARANTINE_BAD_FOREX_ROWS_SQL,
    "upsert_latest_rates": UPSERT_LATEST_RATES_SQL,
    "restated_rates": RESTATED_RATES_SQL,
    "delivery_lateness": DELIVERY_LATENESS_SQL,
    "apply_rate_deliveries": APPLY_RATE_DELIVERIES_SQL,
}
