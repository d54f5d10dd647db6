"""Check scoring and service metrics against hand-calculated results on small synthetic tables."""

import math
from datetime import date, timedelta

import pytest

from tests.odd_tables import START_TIME
from tests.support import write_tables
from txrisk.plans import monitoring, profiling

# tx_id, account, amount, label, score and scoring day (offset from START_TIME).
SCORED_ROWS = [
    (1, "A", 0.0, 1, 0.9, 0),
    (2, "A", 0.0, 0, 0.6, 0),
    (3, "B", 0.0, 1, 0.6, 1),
    (4, "B", 10.0, 0, 0.2, 1),
    (5, "C", None, 0, 0.2, 1),
]
# log_id, seconds since START_TIME, route, status, duration and request size.
LOG_ROWS = [
    (1, 0, "/predict", 200, 10.0, 100),
    (1, 0, "/predict", 200, 10.0, 100),
    (2, 14, "/predict", 500, 100.0, None),
    (3, 15, None, 404, -1.0, 7),
    (4, 300, "/predict", 503, 600.0, 50),
]
MARCH_31 = date(2025, 3, 31)
APRIL_1 = date(2025, 4, 1)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    history = [
        {
            "tx_id": tx_id,
            "step": 1,
            "name_orig": account,
            "amount": amount,
            "is_fraud": label,
        }
        for tx_id, account, amount, label, *_ in SCORED_ROWS
    ]
    scores = [
        {
            "tx_id": tx_id,
            "model_version": "v",
            "score": score,
            "scored_at": START_TIME + timedelta(days=day),
        }
        for tx_id, *_, score, day in [
            *SCORED_ROWS,
            SCORED_ROWS[0],
            (6, 0.4, 1),
            (7, -1.0, 1),
        ]
    ]
    log_columns = (
        "log_id",
        "logged_at",
        "route",
        "status_code",
        "duration_ms",
        "request_bytes",
    )
    log_records = [
        dict(zip(log_columns, (log_id, at(seconds), *rest)))
        | {"pod": "p", "http_method": "POST"}
        for log_id, seconds, *rest in LOG_ROWS
    ]
    label_updates = [(2, 2, 1), (1, 2, 0), (3, 5, None)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        account_txns=history,
        score_history=scores,
        request_log=log_records,
        txn_feed=[
            dict(zip(("feed_id", "tx_id", "is_fraud"), row)) for row in label_updates
        ],
        batch_records=[{"amount": text} for text in (" 10 ", "1e1", "n/a")],
    )


def test_feature_drift_for_amount(spark, tables):
    drift = profiling.feature_drift(spark, tables).filter("feature = 'amount'").first()
    bin_proportions = [(3.5 / 5, 0.5 / 3), (1.5 / 5, 2.5 / 3)]
    assert (drift.training_count, drift.scoring_count) == (4, 2)
    assert drift.stability_index == pytest.approx(
        sum((q - p) * math.log(q / p) for p, q in bin_proportions)
    )


def test_export_service_metrics(spark, tables):
    rows = monitoring.export_service_metrics(spark, tables).collect()
    metrics = {
        (row.metric, row.handler, row.status_class + row.le): row[-1] for row in rows
    }
    assert metrics["requests_total", "/predict", "5xx"] == 2
    assert metrics["request_bytes_count", "/predict", ""] == 3
    assert metrics["duration_ms_count", "none", ""] == 0
    assert metrics["fine_duration_ms_sum", "", ""] == 710
    bounds = ("100", "500", "1000", "+Inf")
    assert [metrics["duration_ms_bucket", "/predict", bound] for bound in bounds] == [
        2,
        2,
        3,
        3,
    ]


def test_scrape_counter_series(spark, tables):
    elapsed_seconds_expr = f"unix_seconds(scraped_at) - {int(START_TIME.timestamp())}"
    select_exprs = (
        elapsed_seconds_expr,
        "requests_total",
        "errors_total",
        "round(300 * requests_per_second)",
    )
    rows = (
        monitoring.scrape_counter_series(spark, tables)
        .selectExpr(*select_exprs)
        .collect()
    )
    scrapes = {row[0]: row[1:] for row in rows}
    assert sorted(scrapes) == [*range(0, 600, 15)]
    assert [scrapes[t] for t in (0, 15, 300, 315)] == [
        (1, 0, 1),
        (3, 1, 3),
        (4, 2, 3),
        (4, 2, 1),
    ]
