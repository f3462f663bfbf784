"""Time series analytics per currency pair. All functions take deduplicated quotes: see ``quotes``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import format_date, format_month
from cambist.operators.quotes import PAIR_KEYS, pair_date_window, with_returns
from cambist.sources.scratch import materialize


def latest_rates(quotes: DataFrame) -> DataFrame:
    """Return each pair's latest quote, change from the previous quote and days behind the market."""
    recency_window = Window.partitionBy(*PAIR_KEYS).orderBy(F.desc("date"))
    last_two = quotes.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") <= 2
    )
    latest = materialize(
        last_two.withColumn("previous_date", F.lead("date").over(recency_window))
        .withColumn("change_ratio", F.col("rate") / F.lead("rate").over(recency_window))
        .filter(F.col("age") == 1)
        .select(*PAIR_KEYS, "date", "rate", "previous_date", "change_ratio")
    )
    market_date = latest.agg(F.max(F.to_date("date"))).scalar()
    return latest.withColumn("days_behind", F.datediff(market_date, F.to_date("date")))


def compute_rolling_stats(quotes: DataFrame, length: int = 20) -> DataFrame:
    """Compute log returns, plus a rolling mean and volatility (null until ``length`` values exist)."""
    rolling_window = pair_date_window().rowsBetween(1 - length, 0)
    row_number = F.row_number().over(pair_date_window())
    mean = F.when(row_number >= length, F.avg("rate").over(rolling_window))
    volatility = F.when(
        row_number > length, F.stddev_samp("log_return").over(rolling_window)
    )
    return with_returns(quotes).select(
        *PAIR_KEYS,
        "date",
        "rate",
        "log_return",
        mean.alias(f"mean_{length}"),
        volatility.alias(f"volatility_{length}"),
    )


def compute_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and mean rate per pair and month."""
    day = F.to_date("date")
    return quotes.groupBy(*PAIR_KEYS, format_month("date").alias("month")).agg(
        F.min_by("rate", day).alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        F.max_by("rate", day).alias("close_rate"),
        F.avg("rate").alias("mean_rate"),
        F.count("*").alias("quotes"),
    )


def forward_fill_rates(quotes: DataFrame) -> DataFrame:
    """Forward-fill rates for every calendar day from a pair's first quote to its last."""
    day = F.to_date("date")
    span_days = F.coalesce(
        F.datediff(F.lead(day).over(pair_date_window()), day), F.lit(1)
    )
    spans = quotes.withColumn("days_in_force", span_days)
    day_offsets = F.sequence(F.lit(0), F.col("days_in_force") - 1)
    return spans.withColumn("age_days", F.explode(day_offsets)).select(
        *PAIR_KEYS,
        format_date(F.date_add(day, "age_days")).alias("date"),
        "rate",
        F.col("date").alias("quote_date"),
        "age_days",
    )


def get_top_movers(quotes: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` pairs per date by absolute return since their previous quote."""
    changes = with_returns(quotes).withColumn("change", F.col("ratio") - 1)
    rank_window = Window.partitionBy("date").orderBy(F.abs("change").desc(), *PAIR_KEYS)
    return (
        changes.filter(F.isnotnull("change"))
        .select(
            "date",
            F.row_number().over(rank_window).alias("position"),
            *PAIR_KEYS,
            "rate",
            "change",
        )
        .filter(F.col("position") <= count)
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown with its peak, trough and recovery dates."""
    day, rate = F.to_date("date"), F.col("rate")
    with_peak = quotes.withColumn("peak", F.max(rate).over(pair_date_window()))
    # The minimum struct is the deepest drawdown, with ties broken by earliest date.
    depth = rate / F.col("peak") - 1
    drawdown = F.struct(depth.alias("depth"), day.alias("day"), "peak")
    max_drawdown = F.min(F.when(depth < 0, drawdown)).over(
        Window.partitionBy(*PAIR_KEYS)
    )

    def find_first_date(condition: Column) -> Column:
        return format_date(F.min(F.when(condition, day)))

    at_peak = rate >= F.col("worst.peak")
    trough_date = F.col("worst.day")
    return (
        with_peak.withColumn("worst", max_drawdown)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.coalesce(-F.min("worst.depth"), F.lit(0.0)).alias("drawdown"),
            find_first_date(at_peak).alias("peak_date"),
            find_first_date(day == trough_date).alias("trough_date"),
            find_first_date(at_peak & (day > trough_date)).alias("recovery_date"),
        )
    )


def compute_return_correlations(
    quotes: DataFrame, benchmark: tuple[str, str] = ("EUR", "USD"), min_days: int = 20
) -> DataFrame:
    """Compute each pair's correlation and beta to a benchmark, over matching return periods."""
    returns = with_returns(quotes)
    join_keys = ["date", "previous_date"]
    is_benchmark = (F.col(PAIR_KEYS[0]) == benchmark[0]) & (
        F.col(PAIR_KEYS[1]) == benchmark[1]
    )
    benchmark_returns = returns.filter(is_benchmark).select(
        *join_keys, F.col("log_return").alias("market")
    )

    x, y = F.col("market"), F.col("log_return")
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    covariance = F.when(both_have_variance, F.covar_pop(x, y))
    # Safe to broadcast: the benchmark pair has at most one return per calendar day.
    matched = returns.join(F.broadcast(benchmark_returns), join_keys)
    return (
        matched.groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("days"),
            F.try_divide(covariance, F.stddev_pop(x) * F.stddev_pop(y)).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(x)).alias("beta"),
        )
        .filter(F.col("days") >= min_days)
    )
