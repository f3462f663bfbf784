"""Data quality checks on the rate table: malformed values, missing data and anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions import naming
from cambist.functions.times import parse_iso_date, format_date
from cambist.functions.values import is_finite_positive, sum_if
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.quotes import PAIR_KEYS, pair_date_window, filter_valid_rates

NORMAL_RATIO_BOUNDS = (0.92, 1.08)


def build_quality_report(rates: DataFrame) -> DataFrame:
    """Count invalid rates, dates and codes, duplicate rows and conflicts per base currency."""
    valid_rate = F.when(is_finite_positive("rate"), F.col("rate"))
    daily_stats = rates.groupBy(*PAIR_KEYS, "date").agg(
        F.count("*").alias("rows"),
        F.count("rate").alias("rates"),
        F.count(valid_rate).alias("good_rates"),
        (F.min(valid_rate) < F.max(valid_rate)).alias("conflict"),
    )
    return daily_stats.groupBy("base_currency").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("rates")).alias("null_rates"),
        F.sum(F.col("rates") - F.col("good_rates")).alias("bad_rates"),
        sum_if(parse_iso_date("date").isNull(), "rows").alias("bad_dates"),
        sum_if(~F.col("target_currency").rlike(r"\A[A-Z]+\z"), "rows").alias(
            "bad_codes"
        ),
        F.sum(F.col("rows") - 1).alias("surplus_rows"),
        F.count_if("conflict").alias("conflicts"),
    )


def stratified_sample(
    rates: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of up to ``sample_size`` rows per base currency.

    The rows with the smallest hashes are selected. Each task applies the limit locally before the
    shuffle. A null base currency is treated as its own stratum.
    """
    hash_cols = ["source_file", "date", "target_currency", "rate"]
    hash_window = Window.partitionBy("base_currency").orderBy(
        F.xxhash64(F.lit(seed), *hash_cols), *hash_cols
    )
    ranked = rates.withColumn("position", F.row_number().over(hash_window))
    stratum_counts = rates.groupBy(F.col("base_currency").alias("stratum")).count()
    return (
        ranked.filter(F.col("position") <= sample_size)
        .join(stratum_counts, F.col("base_currency").eqNullSafe(F.col("stratum")))
        .select(
            "base_currency",
            "position",
            F.col("count").alias("base_rows"),
            "target_currency",
            "rate",
            "date",
            "source_file",
        )
    )


def get_market_days(valid_rates: DataFrame) -> DataFrame:
    """Return each quoted ``date`` with its ``day_number`` and the previous and next quoted dates.

    There is at most one row per calendar day, so the result is marked for broadcast.
    """
    calendar = valid_rates.agg(F.sort_array(F.collect_set("date")).alias("dates"))
    dates = F.col("dates")
    market_days = F.transform(
        dates,
        lambda date, index: F.struct(
            date.alias("date"),
            index.cast("bigint").alias("day_number"),
            F.get(dates, index - 1).alias("day_before"),
            F.get(dates, index + 1).alias("day_after"),
        ),
    )
    return F.broadcast(calendar.select(F.inline(market_days)))


def find_rate_gaps(rates: DataFrame) -> DataFrame:
    """Find ranges of missing market days between consecutive quoted dates of each pair."""
    valid_rates = filter_valid_rates(rates)
    quoted_days = (
        valid_rates.select(*PAIR_KEYS, "date")
        .distinct()
        .join(get_market_days(valid_rates), "date")
    )
    missing_days = (
        F.col("day_number") - F.lag("day_number").over(pair_date_window()) - 1
    )
    return quoted_days.select(
        *PAIR_KEYS,
        F.lag("day_after").over(pair_date_window()).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        missing_days.alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def build_backfill_requests(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the ranges of requested market days that have no valid rate, per base currency."""
    valid_rates = filter_valid_rates(rates)
    missing_dates = (
        _split_requests_by_month(requests)
        .join(
            get_market_days(valid_rates).withColumn("month", F.trunc("date", "month")),
            "month",
        )
        .filter(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .join(
            valid_rates.select("base_currency", "date").distinct(),
            ["base_currency", "date"],
            "anti",
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("base_currency").orderBy("day_number")
    )
    missing_ranges = (
        missing_dates.withColumn("run", F.col("day_number") - row_number)
        .groupBy("base_currency", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("missing_days"),
        )
    )
    raw_key = naming.raw_key("base_currency", "start_date", "end_date")
    return missing_ranges.drop("run").withColumn("raw_key", raw_key)


def _split_requests_by_month(requests: DataFrame) -> DataFrame:
    """Trim overlaps from each base currency's valid ranges and explode to one row per month."""
    ranges = (
        requests.select(
            "base_currency",
            parse_iso_date("start_date").alias("start"),
            parse_iso_date("end_date").alias("end"),
        )
        .filter(F.col("start") <= F.col("end"))
        .groupBy("base_currency", "start")
        .agg(F.max("end").alias("end"))
    )
    start_window = Window.partitionBy("base_currency").orderBy("start")
    covered_until = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = ranges.withColumn(
        "start", F.greatest("start", F.date_add(covered_until, 1))
    )
    months = F.sequence(
        F.trunc("start", "month"), "end", F.make_ym_interval(months=F.lit(1))
    )
    return trimmed.filter(F.col("start") <= F.col("end")).select(
        "base_currency",
        format_date("start").alias("start_date"),
        format_date("end").alias("end_date"),
        F.explode(months).alias("month"),
    )


def with_local_median(
    quotes: DataFrame, half_window: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Add the median of the ``half_window`` quotes on either side, and the rate's ``ratio`` to it.

    Both are null for a quote with fewer than ``min_neighbours`` neighbours.
    """
    preceding = F.collect_list("rate").over(
        pair_date_window().rowsBetween(-half_window, -1)
    )
    following = F.collect_list("rate").over(
        pair_date_window().rowsBetween(1, half_window)
    )
    count = F.size("neighbours")
    lower, upper = (
        F.get("neighbours", F.shiftright(index, 1)) for index in (count - 1, count)
    )
    return (
        quotes.withColumn("neighbours", F.sort_array(F.concat(preceding, following)))
        .withColumn(
            "local_median", F.when(count >= min_neighbours, (lower + upper) / 2)
        )
        .withColumn("ratio", F.col("rate") / F.col("local_median"))
        .drop("neighbours")
    )


def is_spike(ratio_bounds: tuple[float, float] = NORMAL_RATIO_BOUNDS) -> Column:
    """Check whether the ``ratio`` from :func:`with_local_median` is outside ``ratio_bounds``."""
    return ~F.col("ratio").between(*ratio_bounds)


def find_rate_spikes(
    quotes: DataFrame, ratio_bounds: tuple[float, float] = NORMAL_RATIO_BOUNDS
) -> DataFrame:
    """Find isolated outliers relative to the local median, such as misplaced decimal points."""
    spikes = with_local_median(quotes).filter(is_spike(ratio_bounds))
    return spikes.select(*PAIR_KEYS, "date", "rate", "local_median", "ratio")


def find_constant_rate_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of consecutive quotes with an identical rate, indicating a stale feed or a peg.

    Each run is summarized on its last row, so this needs one sort and no ``groupBy``.
    """
    rate = F.col("rate")
    flagged = repartition_by_size(
        quotes.select(*PAIR_KEYS, "date", "rate"), *PAIR_KEYS
    ).withColumns(
        {
            "position": F.row_number().over(pair_date_window()).cast("bigint"),
            "starts": ~rate.eqNullSafe(F.lag(rate).over(pair_date_window())),
            "ends": ~rate.eqNullSafe(F.lead(rate).over(pair_date_window())),
            "ongoing": F.lead("date").over(pair_date_window()).isNull(),
        }
    )
    cumulative_window = pair_date_window().rowsBetween(Window.unboundedPreceding, 0)
    first_date, first_position = (
        F.max(F.when(F.col("starts"), F.col(name))).over(cumulative_window)
        for name in ("date", "position")
    )
    runs = flagged.withColumns(
        {"first_date": first_date, "quotes": F.col("position") - first_position + 1}
    )
    return runs.filter(F.col("ends") & (F.col("quotes") >= min_quotes)).select(
        *PAIR_KEYS,
        "first_date",
        F.col("date").alias("last_date"),
        "rate",
        "quotes",
        "ongoing",
    )
