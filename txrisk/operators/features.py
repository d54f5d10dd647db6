"""Derive model input features for each transaction from its account's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import step_to_interval
from txrisk.functions.numbers import finite_or_null
from txrisk.functions.scores import has_label
from txrisk.operators.activity import (
    SUMMARY_EXPRS,
    point_in_time_activity,
    aggregate_hourly_totals,
    add_trailing_activity,
)
from txrisk.operators.ordered import with_row_index
from txrisk.schema import ACCOUNT_COL, CATEGORY_COL, LABEL_COL, MODEL_INPUTS

WINDOW_HOURS = (2, 6)
MAX_WINDOW_HOURS = max(WINDOW_HOURS)

# SQL expression for each derived model input, over the output of ``add_trailing_activity``.
DERIVED_INPUTS = {
    "amount_log": "log1p(amount)",
    "tx_count_2h": "count_2h",
    "tx_count_6h": "count_6h",
    "tx_avg_amt_2h": "try_divide(sum_2h, count_2h)",
    "tx_sum_amt_6h": "sum_6h",
    "tx_max_amt_2h": "max_2h",
    "hours_since_last_tx": "coalesce(double(step) - last_step, -1d)",
    "tx_count_so_far": "rows_before",
    "is_returning_user": "int(rows_before > 0)",
}

# The narrowest data type for each column of the training table.
COMPACT_TYPES = {
    "amount": "float",
    "amount_log": "float",
    "tx_count_2h": "smallint",
    "tx_count_6h": "smallint",
    "tx_avg_amt_2h": "float",
    "tx_sum_amt_6h": "float",
    "tx_max_amt_2h": "float",
    "hours_since_last_tx": "float",
    "tx_count_so_far": "int",
    "is_returning_user": "tinyint",
    "is_fraud": "tinyint",
}


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions that have an account and a step, and set non-finite amounts to null."""
    return transactions.filter(_has_account_and_step()).withColumn(
        "amount", finite_or_null("amount")
    )


def get_rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Return the original rows that ``filter_valid_transactions`` drops, with a ``reject_reason``."""
    reason = F.when(F.col(ACCOUNT_COL).isNull(), "no_account").otherwise("no_step")
    return transactions.filter(~_has_account_and_step()).withColumn(
        "reject_reason", reason
    )


def filter_labelled(features: DataFrame) -> DataFrame:
    """Keep rows with a category and a label, as required for training and evaluation."""
    return features.filter(F.col(CATEGORY_COL).isNotNull() & has_label())


def derive_inputs(activity: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Select ``keep_cols``, followed by the model inputs derived from account activity."""
    return activity.selectExpr(
        *keep_cols, *(f"{sql} AS {name}" for name, sql in DERIVED_INPUTS.items())
    )


def temporal_features(
    transactions: DataFrame,
    arrival_cols: Sequence[str] = ("tx_id",),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add the derived model inputs to every valid transaction.

    ``arrival_cols`` is the unique, non-null key that orders transactions within an hour. ``earlier``
    holds hourly totals of older history, for callers that need features for recent rows only.
    """
    activity = add_trailing_activity(
        filter_valid_transactions(transactions), WINDOW_HOURS, arrival_cols, earlier
    )
    return derive_inputs(activity, transactions.columns)


def point_in_time_features(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute model inputs for each incoming transaction as if only it were added to the history."""
    activity = point_in_time_activity(
        aggregate_hourly_totals(filter_valid_transactions(history)),
        filter_valid_transactions(incoming),
        WINDOW_HOURS,
    )
    return derive_inputs(activity, incoming.columns)


def window_features(transactions: DataFrame, window_hours: Sequence[int]) -> DataFrame:
    """Compute the count, sum, mean and maximum of an account's amounts over each trailing window."""
    if not window_hours or min(window_hours) < 1:
        raise ValueError(
            f"Frame widths must be at least one hour, not {list(window_hours)}"
        )
    columns = ["tx_id"]
    for w in window_hours:
        columns += [
            f"count_{w}h AS tx_count_{w}h",
            f"sum_{w}h AS tx_sum_amt_{w}h",
            f"try_divide(sum_{w}h, count_{w}h) AS tx_avg_amt_{w}h",
            f"max_{w}h AS tx_max_amt_{w}h",
        ]
    return add_trailing_activity(
        filter_valid_transactions(transactions), window_hours
    ).selectExpr(*columns)


def account_state(transactions: DataFrame) -> DataFrame:
    """Build the state needed to compute model inputs for each account's next transaction.

    The state holds the account's row count, last active hour and last six hourly totals.
    """
    last_step = F.max("step").over(Window.partitionBy(ACCOUNT_COL))
    hourly_totals = aggregate_hourly_totals(filter_valid_transactions(transactions))
    hourly_totals = hourly_totals.withColumn(
        "age", last_step - F.col("step").cast("bigint")
    )

    def build_hourly_array(column: str, default_sql: str) -> Column:
        ages = reversed(range(MAX_WINDOW_HOURS))
        return F.array(
            *(F.expr(f"max(if(age = {age}, {column}, {default_sql}))") for age in ages)
        )

    return hourly_totals.groupBy(ACCOUNT_COL).agg(
        F.sum("row_count").alias("tx_total"),
        F.max("step").alias("last_step"),
        build_hourly_array("amount_count", "0").alias("hourly_counts"),
        build_hourly_array("amount_sum", "null").alias("hourly_sums"),
        build_hourly_array("amount_max", "null").alias("hourly_maxes"),
    )


def features_from_state(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute ``point_in_time_features`` from ``account_state``, without reading the history.

    The state does not cover transactions dated before their account's last active hour. These get
    the ``reject_reason`` ``before_account_state`` and null for all history-dependent inputs.
    """
    explode_hours_sql = "posexplode(arrays_zip(hourly_counts, hourly_sums, hourly_maxes)) AS (place, hour)"
    hourly_totals = state.selectExpr("*", explode_hours_sql).selectExpr(
        ACCOUNT_COL,
        f"bigint(last_step) - {MAX_WINDOW_HOURS - 1} + place AS step",
        f"if(step = last_step, tx_total, 0) AS {SUMMARY_EXPRS.rows}",
        f"hour.hourly_counts AS {SUMMARY_EXPRS.count}",
        f"hour.hourly_sums AS {SUMMARY_EXPRS.sum}",
        f"hour.hourly_maxes AS {SUMMARY_EXPRS.max}",
    )
    joined = filter_valid_transactions(incoming).join(
        state.selectExpr(ACCOUNT_COL, "last_step AS since"), ACCOUNT_COL, "left"
    )
    reason = F.when(F.expr("step < since"), "before_account_state")
    joined = joined.withColumn("reject_reason", reason)
    activity = point_in_time_activity(hourly_totals, joined, WINDOW_HOURS)
    is_accepted = F.isnull("reject_reason")
    return derive_inputs(activity, [*incoming.columns, "reject_reason"]).withColumns(
        {
            name: F.when(is_accepted, F.col(name))
            for name in DERIVED_INPUTS
            if name != "amount_log"
        }
    )


def order_history(transactions: DataFrame) -> DataFrame:
    """Sort the history by account, hour and arrival order, and add each row's ``sort_position``."""
    seconds = step_to_interval().cast("bigint").alias("tx_seconds")
    keys = filter_valid_transactions(transactions).select("tx_id", ACCOUNT_COL, "step")
    ordered = with_row_index(keys, [ACCOUNT_COL, "step", "tx_id"], "sort_position")
    return ordered.select(*keys.columns, seconds, "sort_position")


def select_model_inputs(
    features: DataFrame, keep_cols: Sequence[str] = ("tx_id",)
) -> DataFrame:
    """Select ``keep_cols``, then the model inputs in order, then the label."""
    return features.select(*keep_cols, *MODEL_INPUTS, LABEL_COL)


def downcast_types(features: DataFrame) -> DataFrame:
    """Cast to ``COMPACT_TYPES``. A value that does not fit becomes null and sets ``overflowed``."""
    target_types = {
        name: dtype for name, dtype in COMPACT_TYPES.items() if name in features.columns
    }
    cast_exprs = {
        name: (
            finite_or_null(f"float({name})")
            if dtype == "float"
            else F.col(name).try_cast(dtype)
        )
        for name, dtype in target_types.items()
    }
    overflow_flags = [
        F.isnotnull(name) & F.isnull(value) for name, value in cast_exprs.items()
    ]
    return features.withColumns(
        cast_exprs | {"overflowed": F.array_contains(F.array(*overflow_flags), True)}
    )


def _has_account_and_step() -> Column:
    return F.expr(f"{ACCOUNT_COL} IS NOT NULL AND step IS NOT NULL")
