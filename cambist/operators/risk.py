"""Models of each pair's daily returns: next-day forecasting and risk profile clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist.operators.quotes import PAIR_KEYS, pair_date_window, with_returns
from cambist.sources.scratch import materialize

# Larger daily moves are treated as bad quotes and excluded from the models.
RETURN_OUTLIER_THRESHOLD = 0.05


def forecast_returns(
    quotes: DataFrame, test_from: str, min_examples: int = 30
) -> DataFrame:
    """Fit ``return = slope * previous return`` per pair and evaluate it from ``test_from`` onward.

    ``rmse`` is the forecast error on the test set; ``naive_rmse`` is that of a no-change baseline.
    The least-squares slope is a ratio of two sums, so all pairs are fitted in the same pass.
    """
    x = F.col("previous_return")
    y = F.col("log_return")
    is_train = F.col("date") < test_from
    examples = (
        with_returns(quotes)
        .withColumn("previous_return", F.lag(y).over(pair_date_window()))
        .filter(_is_inlier(x) & _is_inlier(y))
    )
    pair_window = Window.partitionBy(*PAIR_KEYS)
    sum_xy, sum_xx = (
        F.sum(F.when(is_train, x * factor)).over(pair_window) for factor in (y, x)
    )

    def compute_test_rmse(error: Column) -> Column:
        return F.sqrt(F.avg(F.when(~is_train, error * error)))

    return (
        examples.withColumn("slope", F.try_divide(sum_xy, sum_xx))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count_if(is_train).alias("train_examples"),
            F.count_if(~is_train).alias("test_examples"),
            F.min("slope").alias("slope"),
            compute_test_rmse(y - F.col("slope") * x).alias("rmse"),
            compute_test_rmse(y).alias("naive_rmse"),
        )
        .filter((F.col("train_examples") >= min_examples) & F.isnotnull("slope"))
    )


def cluster_risk_profiles(
    quotes: DataFrame, num_clusters: int = 5, min_returns: int = 30, seed: int = 0
) -> DataFrame:
    """Cluster pairs by the mean and standard deviation of their returns, weighted equally."""
    y = F.col("log_return")
    feature_cols = ["drift", "volatility"]
    pair_stats = materialize(
        with_returns(quotes)
        .filter(_is_inlier(y))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.avg(y).alias("drift"),
            F.stddev_samp(y).alias("volatility"),
            F.count(y).alias("n"),
        )
        .filter(F.col("n") >= min_returns)
    )
    moments = pair_stats.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    if not any(stddev for _, stddev in moments):
        return pair_stats.select(*PAIR_KEYS, *feature_cols, F.lit(0).alias("cluster"))

    standardised = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    features_df = pair_stats.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*PAIR_KEYS, *feature_cols, "cluster")
    )


def _is_inlier(log_return: Column) -> Column:
    return F.abs(log_return) <= RETURN_OUTLIER_THRESHOLD
