"""Queries that derive features from the transaction history."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from txrisk.jobs.features import build_features, refresh_features
from txrisk.operators import features
from txrisk.operators.changes import latest_messages, not_among
from txrisk.operators.lateness import late_row_skew
from txrisk.plans.inputs import load_history_features
from txrisk.schema import FEATURE_COLUMNS
from txrisk.session import new_scratch_dir
from txrisk.sources.tables import read_table, write_table


def temporal_features(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Build the feature table of recent account activity and maturity as of each transaction."""
    history = read_table(spark, data_dir, "account_txns")
    return build_features(history, output or new_scratch_dir(spark, "features"))


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Build the feature table, then refresh it from the change feed."""
    output = output or new_scratch_dir(spark, "refresh")
    temporal_features(spark, data_dir, output)
    return refresh_features(read_table(spark, data_dir, "txn_feed"), output)


def features_for_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for new feed transactions from the history."""
    history = read_table(spark, data_dir, "account_txns")
    new_txns = not_among(
        latest_messages(read_table(spark, data_dir, "txn_feed")), history
    )
    return features.point_in_time_features(history, new_txns).select(*FEATURE_COLUMNS)


def account_state_snapshot(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the state snapshot needed to compute features for each account's next transaction."""
    state = features.account_state(read_table(spark, data_dir, "account_txns"))
    return write_table(
        state, f"{output or new_scratch_dir(spark, 'state')}/account_state"
    )


def features_from_account_state(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute features for new feed transactions from the account state snapshot."""
    history = read_table(spark, data_dir, "account_txns")
    new_txns = not_among(
        latest_messages(read_table(spark, data_dir, "txn_feed")), history
    )
    state = account_state_snapshot(spark, data_dir, output)
    return features.features_from_state(state, new_txns).select(
        *FEATURE_COLUMNS, "reject_reason"
    )


def wide_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account activity over the trailing day and week as of each transaction."""
    history = read_table(spark, data_dir, "account_txns")
    return features.window_features(history, [HOURS_PER_DAY, HOURS_PER_WEEK])


def order_account_history(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the history sorted by account, hour and arrival order, with a global row index."""
    ordered = features.order_history(read_table(spark, data_dir, "account_txns"))
    return write_table(
        ordered, f"{output or new_scratch_dir(spark, 'order')}/ordered_history"
    )


def compact_model_inputs(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the training table of labelled model inputs, downcast to compact types."""
    examples = features.select_model_inputs(
        features.filter_labelled(load_history_features(spark, data_dir))
    )
    path = f"{output or new_scratch_dir(spark, 'compact')}/model_inputs"
    return write_table(features.downcast_types(examples), path)


def late_row_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with training-serving feature skew caused by late-arriving rows."""
    return late_row_skew(read_table(spark, data_dir, "account_txns"))
