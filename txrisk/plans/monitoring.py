"""Queries over the access log of the scoring service."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import service_metrics
from txrisk.session import new_scratch_dir
from txrisk.sources.tables import read_table, write_table


def export_service_metrics(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Publish the service's request counters, size summaries and latency histograms."""
    series = service_metrics.metric_series(read_table(spark, data_dir, "request_log"))
    return write_table(series, f"{output or new_scratch_dir(spark, 'metrics')}/metrics")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by handler, method and status class per 15-second scrape interval."""
    return service_metrics.request_counts(read_table(spark, data_dir, "request_log"))


def payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly request and response bytes per handler for capacity planning."""
    return service_metrics.payload_sizes(read_table(spark, data_dir, "request_log"))


def scrape_counter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each replica's counters and five-minute request rate at each 15-second scrape."""
    return service_metrics.scrape_series(read_table(spark, data_dir, "request_log"))


def latency_quantiles_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles from the fine histogram, as a dashboard would."""
    return service_metrics.histogram_percentiles(
        read_table(spark, data_dir, "request_log")
    )


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages where a handler's server error rate exceeds 5% for at least ten minutes."""
    return service_metrics.error_alerts(read_table(spark, data_dir, "request_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall latency percentiles per handler without sorting the log."""
    return service_metrics.latency_percentiles(
        read_table(spark, data_dir, "request_log")
    )
