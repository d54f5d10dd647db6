"""Counters, histograms and alerts for the scoring service, computed from its access log.

Requests are aggregated before any window function is applied, so window partitions hold one row
per time interval regardless of the traffic on a handler or replica.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import (
    SECONDS_PER_HOUR,
    interval_index,
    interval_start,
    interval_index_to_timestamp,
    utc_date,
)

# Bucket upper bounds in milliseconds for the per-handler and overall duration histograms.
COARSE_BOUNDS_MS = (100, 500, 1000)
FINE_BOUNDS_MS = (
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    1500,
    2000,
    2500,
    3000,
    3500,
    4000,
    4500,
    5000,
    7500,
    10000,
    30000,
    60000,
)

SCRAPE_SECONDS = 15
RATE_SECONDS = 300
SERIES_LABELS = ("handler", "http_method", "status_class")

# SQL expressions that derive each column from the raw request log.
_LOG_COLUMNS = {
    "logged_at": "logged_at",
    "pod": "pod",
    "handler": "coalesce(route, 'none')",
    "http_method": "http_method",
    "status_class": "concat(floor(status_code / 100), 'xx')",
    "is_error": "status_code >= 500",
    "duration_ms": "if(duration_ms >= 0 AND duration_ms < double('inf'), duration_ms, null)",
    "request_bytes": "coalesce(request_bytes, 0)",
    "response_bytes": "coalesce(response_bytes, 0)",
}
_MEASURE_COLUMNS = ("duration_ms", "request_bytes", "response_bytes")


def deduplicate_request_log(log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the request log, selecting ``columns`` first to reduce the shuffle size."""
    requests = log.selectExpr(
        "log_id", *(f"{_LOG_COLUMNS.get(c, c)} AS {c}" for c in columns)
    )
    # Streaming state should hold only IDs; in batch, grouping by every column is faster.
    return (
        requests.dropDuplicates(["log_id"]) if log.isStreaming else requests.distinct()
    )


def interval_metrics(
    log: DataFrame, seconds: int = RATE_SECONDS, counter_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts, sizes and the coarse histogram per interval and series (batch or stream).

    ``counter_cols`` lists additional log columns to sum.
    """
    requests = deduplicate_request_log(
        log, "logged_at", *SERIES_LABELS, *_MEASURE_COLUMNS, *counter_cols
    )
    start = interval_start("logged_at", seconds).alias("window_start")
    totals = (F.sum(name).alias(name) for name in counter_cols)
    return requests.groupBy(start, *SERIES_LABELS).agg(
        *_metric_aggregates(COARSE_BOUNDS_MS), *totals
    )


def metric_series(log: DataFrame) -> DataFrame:
    """Compute all service counters, summaries and histograms, with one row per series."""
    requests = deduplicate_request_log(log, *SERIES_LABELS, *_MEASURE_COLUMNS)
    base_metrics = requests.groupBy(*SERIES_LABELS).agg(
        *_metric_aggregates(FINE_BOUNDS_MS)
    )
    measure_cols = [name for name in base_metrics.columns if name not in SERIES_LABELS]
    rolled_up = base_metrics.rollup(*SERIES_LABELS).agg(
        *(F.expr(f"double(sum({name})) AS {name}") for name in measure_cols),
        F.expr(f"{len(SERIES_LABELS)} - bit_count(grouping_id()) AS label_count"),
    )

    def build_histogram(
        metric: str, bounds: Sequence[int]
    ) -> list[tuple[str, str, str]]:
        return [
            (f"{metric}_count", "", "timed_count"),
            (f"{metric}_sum", "", "duration_ms_sum"),
            *((f"{metric}_bucket", str(bound), f"le_{bound}") for bound in bounds),
            (f"{metric}_bucket", "+Inf", "timed_count"),
        ]

    def build_summary(metric: str) -> list[tuple[str, str, str]]:
        return [
            (f"{metric}_count", "", "request_count"),
            (f"{metric}_sum", "", f"{metric}_sum"),
        ]

    # Index n holds the specs of the series that use the first n labels (0 to 3).
    by_label_count = [
        build_histogram("fine_duration_ms", FINE_BOUNDS_MS),
        build_summary("request_bytes") + build_summary("response_bytes"),
        build_histogram("duration_ms", COARSE_BOUNDS_MS),
        [("requests_total", "", "request_count")],
    ]
    template = "struct('{}' AS metric, '{}' AS le, {} AS metric_value)"
    series = F.array(
        *(
            F.array(*(F.expr(template.format(*spec)) for spec in specs))
            for specs in by_label_count
        )
    )
    label_exprs = [f"coalesce({name}, '') AS {name}" for name in SERIES_LABELS]
    return rolled_up.select(
        *SERIES_LABELS, F.inline(F.get(series, "label_count"))
    ).selectExpr("metric", *label_exprs, "le", "metric_value")


def request_counts(log: DataFrame, seconds: int = SCRAPE_SECONDS) -> DataFrame:
    """Count requests per interval and series (batch or stream)."""
    start = interval_start("logged_at", seconds).alias("window_start")
    requests = deduplicate_request_log(log, "logged_at", *SERIES_LABELS)
    return requests.groupBy(start, *SERIES_LABELS).agg(
        F.count("*").alias("request_count")
    )


def payload_sizes(log: DataFrame) -> DataFrame:
    """Sum and average request and response bytes per hour and handler, treating nulls as 0."""
    size_cols = ("request_bytes", "response_bytes")
    return (
        deduplicate_request_log(log, "logged_at", "handler", *size_cols)
        .groupBy(_hour_start(), "handler")
        .agg(
            F.count("*").alias("request_count"),
            *(F.sum(name).alias(f"{name}_sum") for name in size_cols),
            *(F.avg(name).alias(f"{name}_mean") for name in size_cols),
        )
    )


def scrape_series(log: DataFrame) -> DataFrame:
    """Compute cumulative counters and the five-minute request rate per replica and scrape.

    Only scrapes with a request in the preceding five minutes are returned.
    """
    scrapes_per_window = RATE_SECONDS // SCRAPE_SECONDS
    shifted_ts = F.col("logged_at") - F.expr("INTERVAL 1 MICROSECOND")
    pod_window = Window.partitionBy("pod").orderBy("scrape")
    active_scrapes = (
        deduplicate_request_log(log, "logged_at", "pod", "is_error")
        # A request logged exactly at the scrape timestamp is included in that scrape.
        .withColumn("just_before", shifted_ts)
        .groupBy(
            "pod", (interval_index("just_before", SCRAPE_SECONDS) + 1).alias("scrape")
        )
        .agg(F.count("*").alias("requests"), F.count_if("is_error").alias("errors"))
        .withColumn("next_busy", F.lead("scrape").over(pod_window))
    )
    fill_count_expr = f"least({scrapes_per_window}, next_busy - scrape) - 1"
    gap_filled = active_scrapes.selectExpr(
        "*", f"explode(sequence(0, {fill_count_expr})) AS age"
    )
    scrapes = gap_filled.selectExpr(
        "pod",
        "scrape + age AS scrape",
        "if(age = 0, requests, 0) AS requests",
        "if(age = 0, errors, 0) AS errors",
    )
    rolling_requests = F.sum("requests").over(
        pod_window.rangeBetween(1 - scrapes_per_window, 0)
    )
    return scrapes.select(
        "pod",
        interval_index_to_timestamp(F.col("scrape"), SCRAPE_SECONDS).alias(
            "scraped_at"
        ),
        F.sum("requests").over(pod_window).alias("requests_total"),
        F.sum("errors").over(pod_window).alias("errors_total"),
        (rolling_requests / RATE_SECONDS).alias("requests_per_second"),
    )


def histogram_percentiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate hourly latency percentiles by interpolating within the fine histogram's buckets."""
    bucket_counts = [
        F.expr(f"count_if(duration_ms <= {bound})") for bound in FINE_BOUNDS_MS
    ]
    # The overflow bucket has no upper bound, so percentiles in it are clamped to the last bound.
    latency_expr = f"""coalesce(
        edges[lower] + (get(edges, lower + 1) - edges[lower])
            * ((percentile_no * request_count - 100 * at_most[lower])
                / (100 * (get(at_most, lower + 1) - at_most[lower]))),
        {FINE_BOUNDS_MS[-1]})"""
    below_rank_expr = (
        "filter(at_most, reached -> 100 * reached < percentile_no * request_count)"
    )
    return (
        deduplicate_request_log(log, "logged_at", "duration_ms")
        .filter("duration_ms IS NOT NULL")
        .groupBy(_hour_start())
        .agg(
            F.count("*").alias("request_count"),
            F.array(F.lit(0), *bucket_counts).alias("at_most"),
        )
        .withColumn("percentile_no", F.explode(F.lit(list(percentiles))))
        .withColumn("edges", F.lit([0, *FINE_BOUNDS_MS]))
        .withColumn("lower", F.expr(f"size({below_rank_expr}) - 1"))
        .selectExpr(
            "hour_start",
            "percentile_no",
            "request_count",
            f"{latency_expr} AS latency_ms",
        )
    )


def latency_percentiles(log: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate daily and overall latency percentiles per handler, with rank error 1/accuracy."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    time_spans = F.array(utc_date("logged_at").cast("string"), F.lit("all"))
    return (
        deduplicate_request_log(log, "logged_at", "handler", "duration_ms")
        .filter("duration_ms IS NOT NULL")
        .withColumn("time_span", F.explode(time_spans))
        .groupBy("handler", "time_span")
        .agg(
            F.count("*").alias("request_count"),
            F.percentile_approx(
                "duration_ms", list(quantiles.values()), accuracy
            ).alias("found"),
        )
        .withColumns({name: F.col("found")[i] for i, name in enumerate(quantiles)})
        .drop("found")
    )


def error_alerts(log: DataFrame) -> DataFrame:
    """Build per-handler alerts for consecutive five-minute intervals with a high error rate."""
    return build_alerts(interval_errors(log).filter("is_bad"))


def interval_errors(log: DataFrame, threshold_percent: int = 5) -> DataFrame:
    """Count ``requests`` and ``errors`` per handler and interval (batch or stream)."""
    return (
        deduplicate_request_log(log, "logged_at", "handler", "is_error")
        .groupBy(
            "handler", interval_index("logged_at", RATE_SECONDS).alias("interval_no")
        )
        .agg(F.count("*").alias("requests"), F.count_if("is_error").alias("errors"))
        .withColumn("is_bad", F.expr(f"100 * errors > {threshold_percent} * requests"))
    )


def build_alerts(breached_intervals: DataFrame, min_intervals: int = 2) -> DataFrame:
    """Build one alert per run of at least ``min_intervals`` consecutive threshold breaches.

    ``breached_intervals`` holds the rows of ``interval_errors`` where ``is_bad`` is true.
    """
    row_num = F.row_number().over(Window.partitionBy("handler").orderBy("interval_no"))
    return (
        breached_intervals
        # Gaps and islands: interval number minus row number is constant within a consecutive run.
        .withColumn("run", F.col("interval_no") - row_num)
        .groupBy("handler", "run")
        .agg(
            interval_index_to_timestamp(F.min("interval_no"), RATE_SECONDS).alias(
                "started_at"
            ),
            interval_index_to_timestamp(F.max("interval_no") + 1, RATE_SECONDS).alias(
                "ended_at"
            ),
            F.sum("requests").alias("request_count"),
            F.sum("errors").alias("error_count"),
            F.expr("max(errors / requests) AS peak_error_share"),
            F.count("*").alias("length"),
        )
        .filter(F.col("length") >= min_intervals)
        .drop("run", "length")
    )


def _metric_aggregates(bounds: Sequence[int]) -> list[Column]:
    agg_exprs = [
        "count(*) AS request_count",
        "sum(request_bytes) AS request_bytes_sum",
        "sum(response_bytes) AS response_bytes_sum",
        "count(duration_ms) AS timed_count",
        "coalesce(sum(duration_ms), 0) AS duration_ms_sum",
        *(f"count_if(duration_ms <= {bound}) AS le_{bound}" for bound in bounds),
    ]
    return [F.expr(agg_expr) for agg_expr in agg_exprs]


def _hour_start() -> Column:
    return interval_start("logged_at", SECONDS_PER_HOUR).alias("hour_start")
