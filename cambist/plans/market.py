"""Plans for exchange rate analytics: time series, conversions, consistency checks and risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.operators import arbitrage, consistency, conversions, risk, timeseries
from cambist.operators.quotes import get_current_quotes
from cambist.plans.shared_sql import QUOTES_CTE
from cambist.sources.inputs import read_table

_RETURNS_CTE = f"""{QUOTES_CTE},
returns AS (
    SELECT *, lag(date) OVER w AS previous_date, rate / lag(rate) OVER w AS ratio, ln(ratio) AS y,
           ln(lag(rate) OVER w / lag(rate, 2) OVER w) AS x
    FROM quotes WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY date)
)"""


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_quotes(read_table(spark, data_dir, "exchange_rates"))


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency pair's latest rate, most recent change and staleness in days."""
    return timeseries.latest_rates(_read_quotes(spark, data_dir))


LATEST_RATES_SQL = f"""
WITH {_RETURNS_CTE}
SELECT base_currency, target_currency, date, rate, previous_date, ratio AS change_ratio,
       (max(date::DATE) OVER () - date::DATE)::INT AS days_behind
FROM returns QUALIFY date = max(date) OVER (PARTITION BY base_currency, target_currency)"""


def rolling_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and the 20-quote rolling mean and volatility for each pair."""
    return timeseries.compute_rolling_stats(_read_quotes(spark, data_dir))


ROLLING_RATE_STATS_SQL = f"""
WITH {_RETURNS_CTE}
SELECT base_currency, target_currency, date, rate, y AS log_return,
       CASE WHEN count(rate) OVER w = 20 THEN avg(rate) OVER w END AS mean_20,
       CASE WHEN count(y) OVER w = 20 THEN stddev_samp(y) OVER w END AS volatility_20
FROM returns
WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY date ROWS 19 PRECEDING)"""


def monthly_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly OHLC bars and mean rates for each pair."""
    return timeseries.compute_monthly_bars(_read_quotes(spark, data_dir))


MONTHLY_RATE_BARS_SQL = f"""
WITH {QUOTES_CTE}
SELECT base_currency, target_currency, date[:7] AS month, arg_min(rate, date) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, date) AS close_rate,
       avg(rate) AS mean_rate, count(*) AS quotes
FROM quotes GROUP BY ALL"""


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill rates to every calendar day, covering weekends, holidays and outages."""
    return timeseries.forward_fill_rates(_read_quotes(spark, data_dir))


CALENDAR_FILLED_RATES_SQL = f"""
WITH {QUOTES_CTE},
calendar AS (
    SELECT base_currency, target_currency,
           unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE::VARCHAR
               AS date
    FROM quotes GROUP BY base_currency, target_currency
)
SELECT c.*, rate, q.date AS quote_date, (c.date::DATE - q.date::DATE)::INT AS age_days
FROM calendar c ASOF JOIN quotes q USING (base_currency, target_currency, date)"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the largest absolute percentage change on each date."""
    return timeseries.get_top_movers(_read_quotes(spark, data_dir))


TOP_DAILY_MOVERS_SQL = f"""
WITH {_RETURNS_CTE}
SELECT date,
       (row_number() OVER (
           PARTITION BY date ORDER BY abs(ratio - 1) DESC, base_currency, target_currency
       ))::INT AS position,
       base_currency, target_currency, rate, ratio - 1 AS change
FROM returns WHERE ratio IS NOT NULL QUALIFY position <= 10"""


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown and its recovery date, if any."""
    return timeseries.compute_max_drawdowns(_read_quotes(spark, data_dir))


MAX_DRAWDOWNS_SQL = f"""
WITH {QUOTES_CTE},
falls AS (
    SELECT *, max(rate) OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS peak,
           1 - rate / peak AS drawdown
    FROM quotes
),
worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (
        PARTITION BY base_currency, target_currency ORDER BY drawdown DESC, date) = 1
)
SELECT base_currency, target_currency, drawdown,
       min(q.date) FILTER (drawdown > 0 AND q.rate = peak) AS peak_date,
       min(w.date) FILTER (drawdown > 0) AS trough_date,
       min(q.date) FILTER (drawdown > 0 AND q.date > w.date AND q.rate >= peak) AS recovery_date
FROM worst w JOIN quotes q USING (base_currency, target_currency) GROUP BY ALL"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each pair's returns against EUR/USD."""
    return timeseries.compute_return_correlations(_read_quotes(spark, data_dir))


RETURN_CORRELATIONS_SQL = f"""
WITH {_RETURNS_CTE}
SELECT r.base_currency, r.target_currency, count(*) AS days,
       CASE WHEN count(DISTINCT r.y) > 1 AND count(DISTINCT b.y) > 1 THEN corr(r.y, b.y) END
           AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(r.y, b.y) END AS beta
FROM returns r JOIN returns b USING (date, previous_date)
WHERE b.base_currency = 'EUR' AND b.target_currency = 'USD'
GROUP BY r.base_currency, r.target_currency HAVING count(*) >= 20"""


def rebase_rates_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase all currencies to USD using cross rates, without fetching USD-based quotes."""
    rebased = conversions.rebase(_read_quotes(spark, data_dir), "USD")
    return rebased.withColumnRenamed("per_unit", "per_usd")


REBASE_RATES_TO_USD_SQL = f"""
WITH {QUOTES_CTE},
offered AS (
    SELECT base_currency, date, target_currency, rate FROM quotes
    WHERE base_currency <> target_currency
    UNION
    SELECT base_currency, date, base_currency, 1 FROM quotes WHERE base_currency <> target_currency
)
SELECT date, c.target_currency AS currency, c.rate / usd.rate AS per_usd, base_currency AS via_base
FROM offered c JOIN offered usd USING (base_currency, date)
WHERE usd.target_currency = 'USD' AND c.target_currency <> 'USD'
QUALIFY row_number() OVER (PARTITION BY date, currency ORDER BY via_base <> 'USD', via_base) = 1"""


def convert_purchases_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert purchases from EUR to USD, GBP and JPY using rates as of the purchase date."""
    purchases = read_table(spark, data_dir, "events").filter(
        F.col("event_type") == "purchase"
    )
    converted = conversions.convert_as_of(
        purchases.withColumn("day", F.to_date("ts")),
        _read_quotes(spark, data_dir),
        base="EUR",
        targets=("USD", "GBP", "JPY"),
    )
    return converted.select(
        "event_id", "target_currency", "quote_date", "rate", "amount"
    )


CONVERT_PURCHASES_ASOF_SQL = f"""
WITH {QUOTES_CTE},
wanted AS (
    SELECT event_id, value, ts::DATE::VARCHAR AS day, unnest(['USD', 'GBP', 'JPY']) AS currency
    FROM events WHERE event_type = 'purchase'
)
SELECT event_id, currency AS target_currency, date AS quote_date, rate, value * rate AS amount
FROM wanted ASOF LEFT JOIN (SELECT * FROM quotes WHERE base_currency = 'EUR')
    ON currency = target_currency AND day >= date"""


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reachable currency's rate per EUR via the shortest path of quoted pairs."""
    routes = conversions.conversion_routes(
        read_table(spark, data_dir, "exchange_rates"), "EUR"
    )
    return routes.withColumnRenamed("per_unit", "per_eur")


CONVERSION_ROUTES_SQL = f"""
WITH RECURSIVE {QUOTES_CTE},
pairs AS (
    SELECT base_currency, target_currency, arg_max(rate, date) AS rate FROM quotes GROUP BY ALL
),
links (here, there, inverted, factor) AS (
    SELECT base_currency, target_currency, false, rate FROM pairs
    UNION ALL
    SELECT target_currency, base_currency, true, 1 / rate FROM pairs
),
routes (currency, hops, via, per_eur) USING KEY (currency) AS (
    SELECT 'EUR', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL (
        SELECT there, hops + 1, here, per_eur * factor FROM routes JOIN links ON here = currency
        WHERE there NOT IN (SELECT currency FROM recurring.routes)
        QUALIFY row_number() OVER (PARTITION BY there ORDER BY here, inverted) = 1
    )
)
SELECT * FROM routes"""


def currency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each month's currency graph to detect isolated groups."""
    return conversions.currency_groups(read_table(spark, data_dir, "exchange_rates"))


CURRENCY_GROUPS_SQL = f"""
WITH RECURSIVE {QUOTES_CTE},
links (month, here, there) AS (
    SELECT date[:7], base_currency, target_currency FROM usable
    UNION
    SELECT date[:7], target_currency, base_currency FROM usable
),
reachable (month, currency, here) AS (
    SELECT month, here, here FROM links
    UNION
    SELECT month, currency, there FROM reachable JOIN links USING (month, here)
)
SELECT month, currency, min(here) AS group_code, count(*) AS group_size
FROM reachable GROUP BY ALL"""


def inverse_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a pair's rate is inconsistent with its inverse quote."""
    return consistency.inverse_mismatches(_read_quotes(spark, data_dir))


INVERSE_RATE_MISMATCHES_SQL = f"""
WITH {QUOTES_CTE}
SELECT ab.base_currency AS currency_a, ab.target_currency AS currency_b, ab.date,
       ab.rate AS rate_ab, ba.rate AS rate_ba, ab.rate * ba.rate AS round_trip
FROM quotes ab JOIN quotes ba ON ab.date = ba.date
    AND ab.base_currency = ba.target_currency AND ab.target_currency = ba.base_currency
WHERE currency_a < currency_b AND abs(round_trip - 1) > 0.001"""


def triangle_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct rates that are inconsistent with cross rates through a third currency."""
    return consistency.triangle_mismatches(_read_quotes(spark, data_dir))


TRIANGLE_RATE_MISMATCHES_SQL = f"""
WITH {QUOTES_CTE},
legs AS (SELECT * FROM quotes WHERE base_currency <> target_currency),
routes AS (
    SELECT ac.*, abs(ab.rate * bc.rate / ac.rate - 1) AS deviation
    FROM legs ac
    JOIN legs ab ON ab.date = ac.date AND ab.base_currency = ac.base_currency
    JOIN legs bc ON bc.date = ac.date AND bc.base_currency = ab.target_currency
        AND bc.target_currency = ac.target_currency
)
SELECT base_currency, target_currency, date, rate, count(*) AS routes,
       count(*) FILTER (deviation > 0.001) AS mismatches, max(deviation) AS worst_deviation
FROM routes GROUP BY ALL HAVING mismatches > 0"""


def arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day arbitrage cycles that gain over 0.1%, and the quotes that cause them."""
    return arbitrage.arbitrage_cycles(_read_quotes(spark, data_dir))


def forecast_pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-day return model per pair and evaluate it on data from October 2024 onward."""
    return risk.forecast_returns(_read_quotes(spark, data_dir), test_from="2024-10-01")


FORECAST_PAIR_RETURNS_SQL = f"""
WITH {_RETURNS_CTE},
examples AS (
    SELECT *, date < '2024-10-01' AS trains FROM returns WHERE abs(x) <= 0.05 AND abs(y) <= 0.05
),
models AS (
    SELECT base_currency, target_currency, count(*) AS train_examples,
           sum(x * y) / sum(x * x) AS slope
    FROM examples WHERE trains GROUP BY ALL HAVING count(*) >= 30 AND bool_or(x <> 0)
)
SELECT base_currency, target_currency, train_examples,
       count(*) FILTER (NOT trains) AS test_examples, slope,
       sqrt(avg((y - slope * x) ^ 2) FILTER (NOT trains)) AS rmse,
       sqrt(avg(y ^ 2) FILTER (NOT trains)) AS naive_rmse
FROM examples JOIN models USING (base_currency, target_currency) GROUP BY ALL"""


def cluster_currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster currency pairs into five risk profiles by trend and volatility."""
    return risk.cluster_risk_profiles(_read_quotes(spark, data_dir))
