"""Rank audit log calls by how far they deviate from their principal's baseline behaviour.

Baselines count days rather than calls, and exclude the day of the call being scored. A burst of
calls from a new address therefore cannot inflate its own baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import HOUR_S, period_index, utc_day
from cambist.functions.values import explode_rows, sum_if
from cambist.operators.audit import parse_messages
from cambist.operators.generic.joins import splittable_join
from cambist.sources.scratch import materialize

TRAITS = ("action", "address", "network", "hour")

# Maximum number of feature values for which a principal-day's surprisals are packed into one row.
PACKED_VALUES = 256

_CALL = ["record_id", "account_id", "principal", "ts", "action", "address"]
_ACCOUNT = ["account_id", "trait"]
_PRINCIPAL = ["account_id", "principal", "trait"]
_DAY = ["account_id", "principal", "day"]


def compute_anomaly_scores(
    audit_log: DataFrame, packed_values: int = PACKED_VALUES
) -> DataFrame:
    """Score each call and rank it within its account as ``position``, most anomalous first.

    A call has four features: its action, its address, that address's leading block, and its UTC
    hour. ``<trait>_bits`` is the surprisal, or -log2 of the probability that the principal uses
    that value on a given day. ``score`` is their sum, so each extra bit means half as likely.
    Equal scores share a position. Calls without a principal have no baseline and are not scored.
    ``packed_values`` does not affect the result.
    """
    calls = materialize(
        parse_messages(audit_log).dropna(subset=["principal"]).select(*_CALL).distinct()
    )
    derived_cols = {
        "day": utc_day("ts"),
        "network": F.regexp_extract("address", "^[^.:]*", 0),
        "hour": F.pmod(period_index("ts", HOUR_S), F.lit(24)).cast("string"),
    }
    calls = calls.withColumns(derived_cols)
    observations = materialize(_count_feature_value_days(calls))
    surprisals = _compute_surprisal(observations)
    oversized_days = materialize(
        observations.groupBy(*_DAY).count().filter(F.col("count") > packed_values)
    )

    if oversized_days.isEmpty():
        with_bits = _join_surprisal_by_day(calls, surprisals)
    else:
        inputs = (calls, materialize(surprisals))
        small, large = (
            [df.join(oversized_days, _DAY, how) for df in inputs]
            for how in ("anti", "semi")
        )
        with_bits = _join_surprisal_by_day(*small).unionByName(
            _join_surprisal_by_value(*large)
        )
    score = F.round(sum(F.col(f"{name}_bits") for name in TRAITS), 3)
    scored = materialize(with_bits.withColumn("score", score))
    # Rounding to three decimals keeps score cardinality low, however many calls an account has.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("account_id").orderBy(F.desc("score"))
    )
    positions = scored.groupBy("account_id", "score").count()
    positions = positions.withColumn("position", cumulative_count - F.col("count") + 1)
    return _sort_merge_join(scored, positions.drop("count"), ["account_id", "score"])


def _explode_features(calls: DataFrame) -> DataFrame:
    """Return one row per call and feature (``trait``) with a non-null ``value``."""
    features = explode_rows({"trait": F.lit(name), "value": name} for name in TRAITS)
    return calls.select(*_CALL, "day", features).filter(F.isnotnull("value"))


def _join_surprisal_by_day(calls: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Look up surprisals in one packed row per principal-day, so each call is shuffled once."""
    entry = F.struct("value", "bits")
    feature = F.col("trait")
    entries = {name: F.collect_list(F.when(feature == name, entry)) for name in TRAITS}
    packed = surprisals.groupBy(*_DAY).agg(
        *(F.map_from_entries(entries[name]).alias(f"bits_by_{name}") for name in TRAITS)
    )
    lookups = {name: F.try_element_at(f"bits_by_{name}", name) for name in TRAITS}
    bits = (
        F.coalesce(lookups[name], F.lit(0.0)).alias(f"{name}_bits") for name in TRAITS
    )
    return _sort_merge_join(calls, packed, _DAY).select(*_CALL, *bits)


def _join_surprisal_by_value(calls: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Join surprisals for days of any cardinality, shuffling each call once per feature."""
    bits = (
        sum_if(F.col("trait") == name, "bits").alias(f"{name}_bits") for name in TRAITS
    )
    matched = splittable_join(
        _explode_features(calls), surprisals, [*_PRINCIPAL, "value", "day"]
    )
    return matched.groupBy(*_CALL).agg(*bits)


def _sort_merge_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Force a sort-merge join: both sides grow with the log and far exceed their on-disk size."""
    return splittable_join(left, right.hint("merge"), keys)


def _count_feature_value_days(calls: DataFrame) -> DataFrame:
    """For each principal, feature value and day, count the other days with that value."""
    value_days = F.count("*").over(Window.partitionBy(*_PRINCIPAL, "value"))
    observations = (
        _explode_features(calls).select(*_PRINCIPAL, "value", "day").distinct()
    )
    return observations.withColumn("other_value_days", value_days - 1)


def _compute_surprisal(observations: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) of each feature value observed for a principal on a day.

    The probability is the fraction of the principal's other days with that value, smoothed towards
    the account-wide fraction. As in Witten-Bell smoothing, this prior gains weight the more often
    the principal has one-off values. A new principal is thus scored against the account baseline.
    """
    principal_window = Window.partitionBy(*_PRINCIPAL)
    has_one_off = F.col("has_one_off")
    principal_days = (
        observations.groupBy(*_PRINCIPAL, "day")
        .agg(F.bool_or(F.col("other_value_days") == 0).cast("int").alias("has_one_off"))
        .withColumn("other_days", F.count("*").over(principal_window) - 1)
        .withColumn(
            "weight", F.sum(has_one_off).over(principal_window) - has_one_off + 1
        )
    )
    account_counts = splittable_join(
        observations.groupBy(*_ACCOUNT, "value").agg(
            F.count_distinct("day").alias("account_value_days")
        ),
        observations.groupBy(*_ACCOUNT).agg(
            F.count_distinct("day").alias("account_days")
        ),
        _ACCOUNT,
    )

    weight = F.col("weight")
    prior = F.col("account_value_days") / F.col("account_days")
    inverse_prob = (F.col("other_days") + weight) / (
        F.col("other_value_days") + weight * prior
    )
    return (
        observations.transform(_sort_merge_join, principal_days, [*_PRINCIPAL, "day"])
        .transform(_sort_merge_join, account_counts, [*_ACCOUNT, "value"])
        .select(*_PRINCIPAL, "value", "day", F.log2(inverse_prob).alias("bits"))
    )
