"""Data quality checks for untyped records from callers that compute their own features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import input_number
from txrisk.schema import NUMERIC_INPUTS

# Each rule is true when a record violates the feature definitions used in training.
# A rule with a missing input evaluates to null and is skipped.
CONSISTENCY_RULES = {
    "wrong_log": "abs(amount_log - log1p(amount)) > 1e-5",
    "mean_above_max": "tx_avg_amt_2h > tx_max_amt_2h",
    "amount_above_max": "amount > tx_max_amt_2h",
    "counts_inverted": "tx_count_2h > tx_count_6h",
    "wrong_returning": "is_returning_user <> int(tx_count_so_far > 0)",
    "wrong_recency": "(hours_since_last_tx = -1) <> (tx_count_so_far = 0)",
}


def coercion_report(records: DataFrame) -> DataFrame:
    """Count parseable, missing and unparseable values per caller and numeric feature."""
    bad_value = F.when(input_number("text").isNull(), F.coalesce("text", F.lit("")))
    # Grouping by the bad value keeps the aggregates numeric, so the full scan uses hash aggregation.
    value_counts = (
        records.unpivot(["record_id", "caller"], NUMERIC_INPUTS, "feature", "text")
        .groupBy("caller", "feature", bad_value.alias("bad"))
        .agg(F.count("*").alias("records"), F.min("record_id").alias("first_id"))
    )
    return value_counts.groupBy("caller", "feature").agg(
        F.expr("sum(if(bad IS NULL, records, 0)) AS readable_count"),
        F.expr("sum(if(bad = '', records, 0)) AS missing_count"),
        F.expr("sum(if(bad <> '', records, 0)) AS unreadable_count"),
        F.expr("min_by(bad, first_id) FILTER (WHERE bad <> '') AS first_bad_value"),
    )


def audit_features(records: DataFrame) -> DataFrame:
    """Count each caller's records that violate ``CONSISTENCY_RULES``, per rule and overall."""
    typed = records.select(
        "caller", *(input_number(name).alias(name) for name in NUMERIC_INPUTS)
    )
    violations = typed.selectExpr(
        "caller", *(f"{sql} AS {name}" for name, sql in CONSISTENCY_RULES.items())
    )
    return violations.groupBy("caller").agg(
        F.count("*").alias("record_count"),
        *(F.count_if(name).alias(name) for name in CONSISTENCY_RULES),
        F.count_if(F.expr(" OR ".join(CONSISTENCY_RULES))).alias("suspect_records"),
    )
