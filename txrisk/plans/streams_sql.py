"""DuckDB SQL reference queries for each streaming job's output after all input is processed."""

from txrisk.plans.evaluation_sql import CONFUSION_COUNTS, VALID_SCORES
from txrisk.plans.features_sql import FEATURES_ON_ARRIVAL, HISTORY_FEATURES
from txrisk.plans.ingest_sql import MERGED_TRANSACTIONS, PARSED_CSV_LINES
from txrisk.plans.monitoring_sql import ERROR_ALERTS, INTERVAL_START, LOGGED_REQUESTS
from txrisk.plans.scoring_sql import (
    SCORED_REQUESTS,
    RESPONSES,
    SERVING_MODEL_FILTER,
    WITH_SCORES,
)
from txrisk.plans.validation_sql import VALIDATED_REQUESTS, PARSED_REQUESTS

SCORED_RECORDS = f"""
SELECT request_id, unnest(range(len(predictions)))::INT AS record_no,
    unnest(predictions) AS prediction, unnest(probabilities) AS probability, model_version
FROM ({RESPONSES}) WHERE status_code = 200
"""

ROLLOVER_SCORED_REQUESTS = f"""
WITH assigned AS (
    SELECT request_id, records, (
        SELECT first(model_version ORDER BY deployed_at DESC, model_version DESC)
        FROM model_artifacts WHERE deployed_at <= received_at
    ) AS model_version
    FROM ({PARSED_REQUESTS})
)
SELECT request_id, model_version,
    coalesce(status_code, if(assigned.records IS NULL, 422, 503)) AS status_code, predictions
FROM assigned LEFT JOIN ({SCORED_REQUESTS.format(models="true")}) USING (request_id, model_version)
"""

HOURLY_OUTCOMES = f"""
SELECT {INTERVAL_START.format(3600)} AS hour_start, caller, outcome, count(*) AS request_count,
    coalesce(sum(record_count), 0)::BIGINT AS record_count
FROM (SELECT *, epoch_us(received_at) AS micros FROM ({VALIDATED_REQUESTS}) WHERE {SERVING_MODEL_FILTER})
GROUP BY ALL
"""

LIVE_FEATURES = f"SELECT * EXCLUDE (is_fraud) FROM ({HISTORY_FEATURES})"

LIVE_DECISIONS = f"""
{WITH_SCORES.format(inputs=FEATURES_ON_ARRIVAL, models=SERVING_MODEL_FILTER)}
SELECT tx_id, tx_count_6h, tx_count_so_far, score AS probability, (score > 0.5)::INT AS prediction
FROM inputs LEFT JOIN (SELECT tx_id, score FROM scored) USING (tx_id)
"""

FILE_LEDGER = f"""
SELECT file_id, count(step) AS accepted_rows, count(reject_reason) AS rejected_rows,
    count(*) FILTER (is_fraud = 1) AS frauds, coalesce(sum(amount), 0) AS amount_total,
    min(step) AS first_step, max(step) AS last_step
FROM ({PARSED_CSV_LINES}) GROUP BY file_id
"""

INTERVAL_METRICS = f"""
SELECT {INTERVAL_START.format(300)} AS window_start, handler, http_method, status_class,
    count(*) AS request_count, sum(request_bytes)::BIGINT AS request_bytes_sum,
    sum(response_bytes)::BIGINT AS response_bytes_sum, count(duration_ms) AS timed_count,
    coalesce(sum(duration_ms), 0) AS duration_ms_sum,
    count(*) FILTER (duration_ms <= 100) AS le_100, count(*) FILTER (duration_ms <= 500) AS le_500,
    count(*) FILTER (duration_ms <= 1000) AS le_1000
FROM ({LOGGED_REQUESTS}) GROUP BY ALL
"""

DAILY_CONFUSION = f"""
SELECT model_version, score_date, {CONFUSION_COUNTS},
    count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS unlabelled
FROM ({VALID_SCORES}) LEFT JOIN ({MERGED_TRANSACTIONS}) USING (tx_id)
GROUP BY model_version, score_date
"""

SCORING_TRAFFIC = f"""
SELECT {INTERVAL_START.format(15)} AS window_start, '/predict' AS handler, 'POST' AS http_method,
    status_code // 100 || 'xx' AS status_class, count(*) AS request_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS request_bytes_sum, count(*) AS timed_count,
    coalesce(sum(len(predictions)), 0)::BIGINT AS scored_records,
    coalesce(sum(list_sum(predictions)), 0)::BIGINT AS flagged_records
FROM (SELECT *, epoch_us(received_at) AS micros FROM ({SCORED_REQUESTS.format(models=SERVING_MODEL_FILTER)}))
GROUP BY ALL
"""

CURRENT_ALERTS = f"""
SELECT *, if(
    make_timestamp((SELECT max(micros) FROM ({LOGGED_REQUESTS}))) >= ended_at + INTERVAL 5 MINUTE,
    'closed', 'open') AS alert_state
FROM ({ERROR_ALERTS})
"""
