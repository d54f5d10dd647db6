"""Queries that profile the history and its features, and measure drift in scoring inputs."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import drift, profiling
from txrisk.plans.inputs import load_history_features
from txrisk.sources.tables import read_table


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day with data quality issues that affect features or labels."""
    return profiling.quality_report(read_table(spark, data_dir, "account_txns"))


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics and missing values per numeric feature, by fraud label."""
    return profiling.feature_profile(load_history_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per numeric feature between the uploaded records and the training history."""
    records = read_table(spark, data_dir, "batch_records")
    return drift.feature_drift(load_history_features(spark, data_dir), records)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edges of 256 quantile bins per numeric feature, matching the boosting bin count."""
    return profiling.feature_quantiles(load_history_features(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time active accounts for sizing the online feature state."""
    return profiling.active_accounts(read_table(spark, data_dir, "account_txns"))


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: accounts that each have at least 0.5% of all historical transactions."""
    return profiling.hot_accounts(read_table(spark, data_dir, "account_txns"))
