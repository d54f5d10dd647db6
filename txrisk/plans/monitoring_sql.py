"""DuckDB SQL queries for the service metrics. Output timestamps are timezone-naive UTC."""

from txrisk.operators.service_metrics import FINE_BOUNDS_MS

LOGGED_REQUESTS = """
SELECT DISTINCT ON (log_id) epoch_us(logged_at) AS micros, pod, coalesce(route, 'none') AS handler,
    http_method, floor(status_code / 100)::INT || 'xx' AS status_class,
    (status_code >= 500)::INT AS failed,
    if(isfinite(duration_ms) AND duration_ms >= 0, duration_ms, NULL) AS duration_ms,
    coalesce(request_bytes, 0) AS request_bytes, coalesce(response_bytes, 0) AS response_bytes
FROM request_log
"""

# SQL template for the start of a request's tumbling window. Format with the window size in seconds.
INTERVAL_START = "make_timestamp(floor(micros / {0}e6)::BIGINT * {0}000000)"

_FINE_BOUNDS = list(FINE_BOUNDS_MS)


def _series_sql(
    metric: str, num_labels: int, agg_expr: str, upper_bound: object = ""
) -> str:
    label_names = ("handler", "http_method", "status_class")
    label_exprs = [
        name if i < num_labels else f"'' AS {name}"
        for i, name in enumerate(label_names)
    ]
    return f"""
        SELECT '{metric}' AS metric, {", ".join(label_exprs)}, '{upper_bound}' AS le,
            coalesce({agg_expr}, 0)::DOUBLE AS metric_value
        FROM requests GROUP BY ALL HAVING count(*) > 0"""


def _histogram_sql(metric: str, num_labels: int, bounds: list[int]) -> list[str]:
    return [
        _series_sql(f"{metric}_count", num_labels, "count(duration_ms)"),
        _series_sql(f"{metric}_sum", num_labels, "sum(duration_ms)"),
        _series_sql(f"{metric}_bucket", num_labels, "count(duration_ms)", "+Inf"),
        *(
            _series_sql(
                f"{metric}_bucket", num_labels, f"count_if(duration_ms <= {b})", b
            )
            for b in bounds
        ),
    ]


METRIC_SERIES = (
    f"WITH requests AS MATERIALIZED ({LOGGED_REQUESTS})"
    + " UNION ALL ".join(
        [
            _series_sql("requests_total", 3, "count(*)"),
            _series_sql("request_bytes_count", 1, "count(*)"),
            _series_sql("request_bytes_sum", 1, "sum(request_bytes)"),
            _series_sql("response_bytes_count", 1, "count(*)"),
            _series_sql("response_bytes_sum", 1, "sum(response_bytes)"),
            *_histogram_sql("duration_ms", 2, [100, 500, 1000]),
            *_histogram_sql("fine_duration_ms", 0, _FINE_BOUNDS),
        ]
    )
)

REQUEST_COUNTS = f"""
SELECT {INTERVAL_START.format(15)} AS window_start, handler, http_method, status_class,
    count(*) AS request_count
FROM ({LOGGED_REQUESTS}) GROUP BY ALL
"""

PAYLOAD_SIZES = f"""
SELECT {INTERVAL_START.format(3600)} AS hour_start, handler, count(*) AS request_count,
    sum(request_bytes)::BIGINT AS request_bytes_sum,
    sum(response_bytes)::BIGINT AS response_bytes_sum,
    avg(request_bytes) AS request_bytes_mean, avg(response_bytes) AS response_bytes_mean
FROM ({LOGGED_REQUESTS}) GROUP BY ALL
"""

SCRAPE_SERIES = f"""
WITH requests AS ({LOGGED_REQUESTS}), scrapes AS (
    SELECT pod, scrape, count(*) / 300 AS requests_per_second
    FROM (SELECT *, (micros // 15000000 + unnest(range(-1, 22))) * 15000000 AS scrape FROM requests)
    WHERE micros > scrape - 300000000 AND micros <= scrape GROUP BY pod, scrape
), counters AS (
    SELECT DISTINCT pod, micros, count(*) OVER so_far AS requests_total,
        (sum(failed) OVER so_far)::BIGINT AS errors_total
    FROM requests WINDOW so_far AS (PARTITION BY pod ORDER BY micros)
)
SELECT scrapes.pod, make_timestamp(scrape) AS scraped_at, requests_total, errors_total,
    requests_per_second
FROM scrapes ASOF JOIN counters ON scrapes.pod = counters.pod AND scrape >= micros
"""

HISTOGRAM_PERCENTILES = f"""
WITH buckets AS (
    SELECT {INTERVAL_START.format(3600)} AS hour_start, bound, count(*) AS request_count,
        count(*) FILTER (duration_ms <= bound) AS reached
    FROM (SELECT *, unnest({_FINE_BOUNDS}) AS bound FROM ({LOGGED_REQUESTS}))
    WHERE duration_ms IS NOT NULL GROUP BY ALL
), edges AS (
    SELECT *, lag(bound, 1, 0) OVER upwards AS lower, lag(reached, 1, 0) OVER upwards AS below
    FROM buckets WINDOW upwards AS (PARTITION BY hour_start ORDER BY bound)
)
SELECT hour_start, percentile_no, request_count, coalesce(arg_min(
    lower + (bound - lower) * (percentile_no * request_count / 100 - below) / (reached - below),
    bound
) FILTER (100 * reached >= percentile_no * request_count), 60000) AS latency_ms
FROM (SELECT *, unnest([50, 95, 99]) AS percentile_no FROM edges) GROUP BY ALL
"""

ERROR_ALERTS = f"""
WITH bad AS (
    SELECT handler, {INTERVAL_START.format(300)} AS began, count(*) AS requests,
        sum(failed) AS errors
    FROM ({LOGGED_REQUESTS}) GROUP BY ALL HAVING 20 * errors > requests
), marked AS (
    SELECT *, lag(began) OVER (PARTITION BY handler ORDER BY began)
        IS DISTINCT FROM began - INTERVAL 5 MINUTE AS opens_run
    FROM bad
), runs AS (
    SELECT *,
        max(if(opens_run, began, NULL)) OVER (PARTITION BY handler ORDER BY began) AS started_at
    FROM marked
)
SELECT handler, started_at, max(began) + INTERVAL 5 MINUTE AS ended_at,
    sum(requests)::BIGINT AS request_count, sum(errors)::BIGINT AS error_count,
    max(errors / requests) AS peak_error_share
FROM runs GROUP BY handler, started_at HAVING count(*) >= 2
"""
