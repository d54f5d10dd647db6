"""DuckDB SQL reference queries for the evaluation metrics on logged scores."""

from txrisk.plans.features_sql import VALID_HISTORY
from txrisk.plans.profiling_sql import DAY_NO

VALID_SCORES = """
SELECT DISTINCT *, make_timestamp(epoch_us(scored_at))::DATE AS score_date
FROM score_history WHERE isfinite(score) AND score BETWEEN 0 AND 1
"""

LABELLED_SCORES = f"""
SELECT tx_id, model_version, score, is_fraud
FROM ({VALID_SCORES}) JOIN account_txns USING (tx_id) WHERE is_fraud IN (0, 1)
"""

LOSS = "-ln(greatest(if(is_fraud = 1, score, 1 - score), 1e-16))"

# Rank-sum AUC: format ``MIDRANK`` with the grouping columns, then aggregate with ``AUC``.
MIDRANK = """rank() OVER (PARTITION BY {0} ORDER BY score)
    + (count(*) OVER (PARTITION BY {0}, score) - 1) / 2 AS midrank"""
AUC = """(sum(midrank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
    / nullif(sum(is_fraud) * sum(1 - is_fraud), 0)"""

CONFUSION_COUNTS = """count(*) FILTER (score > 0.5 AND is_fraud = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND is_fraud = 0) AS false_positives,
    count(*) FILTER (score <= 0.5 AND is_fraud = 1) AS false_negatives,
    count(*) FILTER (score <= 0.5 AND is_fraud = 0) AS true_negatives"""

CLASSIFICATION_REPORT = f"""
WITH per_class AS (
    SELECT model_version, class_label,
        coalesce(avg((is_fraud = class_label)::INT) FILTER (predicted = class_label), 0) AS p,
        coalesce(avg((predicted = class_label)::INT) FILTER (is_fraud = class_label), 0) AS r,
        count(*) FILTER (is_fraud = class_label) AS support
    FROM (
        SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class_label
        FROM ({LABELLED_SCORES})
    )
    WHERE class_label IN (is_fraud, predicted) GROUP BY model_version, class_label
)
SELECT model_version, class_label, p AS class_precision, r AS class_recall,
    if(p + r > 0, 2 * p * r / (p + r), 0) AS f1, support
FROM per_class
"""

CLASSIFICATION_SUMMARY = f"""
SELECT model_version, sum(support)::BIGINT AS support, accuracy,
    avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall, avg(f1) AS macro_f1,
    weighted_avg(class_precision, support) AS weighted_precision,
    weighted_avg(class_recall, support) AS weighted_recall, weighted_avg(f1, support) AS weighted_f1
FROM ({CLASSIFICATION_REPORT}) JOIN (
    SELECT model_version, avg(((score > 0.5)::INT = is_fraud)::INT) AS accuracy
    FROM ({LABELLED_SCORES}) GROUP BY model_version
) USING (model_version)
GROUP BY model_version, accuracy
"""

ROC_AUC = f"""
SELECT model_version, sum(is_fraud)::BIGINT AS frauds, sum(1 - is_fraud)::BIGINT AS non_frauds,
    {AUC} AS auc
FROM (SELECT *, {MIDRANK.format("model_version")} FROM ({LABELLED_SCORES})) GROUP BY model_version
"""

LOG_LOSS = f"""
SELECT model_version, count(*) AS row_count, avg({LOSS}) AS log_loss
FROM ({LABELLED_SCORES}) GROUP BY model_version
"""

_CUMULATIVE_COUNTS = f"""
SELECT *, (sum(is_fraud) OVER downwards)::BIGINT AS tp,
    (sum(1 - is_fraud) OVER downwards)::BIGINT AS fp,
    sum(is_fraud) OVER version AS frauds, sum(1 - is_fraud) OVER version AS non_frauds
FROM ({LABELLED_SCORES})
WINDOW version AS (PARTITION BY model_version),
    downwards AS (PARTITION BY model_version ORDER BY score DESC)
"""

SCORE_CURVES = f"""
SELECT DISTINCT model_version, score AS threshold, tp AS true_positives, fp AS false_positives,
    tp / nullif(frauds, 0) AS true_positive_rate, fp / nullif(non_frauds, 0) AS false_positive_rate,
    tp / (tp + fp) AS alert_precision
FROM ({_CUMULATIVE_COUNTS})
"""

BUDGET_THRESHOLDS = f"""
SELECT model_version, budget_per_mille, min(score) FILTER (flagged) AS threshold,
    count(*) FILTER (flagged AND is_fraud = 1) AS true_positives,
    count(*) FILTER (flagged AND is_fraud = 0) AS false_positives,
    avg(flagged::INT) FILTER (is_fraud = 1) AS fraud_recall
FROM (
    SELECT *, 1000 * fp <= budget_per_mille * non_frauds AS flagged
    FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM ({_CUMULATIVE_COUNTS}))
)
GROUP BY model_version, budget_per_mille
"""

AVERAGE_PRECISION = f"""
SELECT model_version, sum(is_fraud)::BIGINT AS frauds, avg(is_fraud) AS fraud_share,
    avg(tp / (tp + fp)) FILTER (is_fraud = 1) AS average_precision
FROM ({_CUMULATIVE_COUNTS}) GROUP BY model_version
"""

CALIBRATION_BINS = f"""
SELECT *, sum(abs(mean_score - fraud_rate) * row_count) OVER version
    / sum(row_count) OVER version AS calibration_error
FROM (
    SELECT model_version, least(9, floor(10 * score))::INT AS bin_no, count(*) AS row_count,
        sum(is_fraud)::BIGINT AS frauds, avg(score) AS mean_score, avg(is_fraud) AS fraud_rate
    FROM ({LABELLED_SCORES}) GROUP BY model_version, bin_no
)
WINDOW version AS (PARTITION BY model_version)
"""

_SEGMENT_KEY = "model_version, segment_kind, segment_value"

SEGMENT_QUALITY = f"""
WITH described AS (
    SELECT tx_id, type, amount, {DAY_NO}::VARCHAR AS day_text,
        if(row_number() OVER (PARTITION BY name_orig ORDER BY step, tx_id) = 1, 'new', 'returning')
            AS maturity
    FROM ({VALID_HISTORY})
), segmented AS (
    SELECT *, unnest(['day', 'type', 'account']) AS segment_kind,
        unnest([day_text, type, maturity]) AS segment_value
    FROM ({LABELLED_SCORES}) JOIN described USING (tx_id) WHERE type IS NOT NULL
)
SELECT {_SEGMENT_KEY}, count(*) AS row_count, sum(is_fraud)::BIGINT AS frauds,
    count(*) FILTER (score > 0.5) AS flagged,
    count(*) FILTER (score > 0.5 AND is_fraud = 1) AS caught,
    coalesce(sum(amount) FILTER (score <= 0.5 AND is_fraud = 1), 0) AS missed_amount, {AUC} AS auc
FROM (SELECT *, {MIDRANK.format(_SEGMENT_KEY)} FROM segmented) GROUP BY {_SEGMENT_KEY}
"""

REVIEW_QUEUE = f"""
SELECT day_no, (row_number() OVER (
        PARTITION BY day_no ORDER BY top_score DESC, flagged_count DESC, name_orig
    ))::INT AS queue_rank, name_orig, top_score, flagged_count, flagged_amount
FROM (
    SELECT {DAY_NO} AS day_no, name_orig, max(risk) AS top_score, count(*) AS flagged_count,
        coalesce(sum(amount), 0) AS flagged_amount
    FROM ({VALID_HISTORY})
        JOIN (SELECT tx_id, max(score) AS risk FROM ({VALID_SCORES}) GROUP BY tx_id) USING (tx_id)
    WHERE risk > 0.5 GROUP BY day_no, name_orig
)
QUALIFY queue_rank <= 20
"""

SCORE_DRIFT = f"""
WITH scores AS ({VALID_SCORES}), pooled AS (
    SELECT days.*, score, (scores.score_date = days.score_date)::INT AS own
    FROM (SELECT DISTINCT model_version, score_date FROM scores) days
        JOIN scores ON days.model_version = scores.model_version
        AND days.score_date - scores.score_date BETWEEN 0 AND 7
), gaps AS (
    SELECT *, sum(own) OVER upwards / sum(own) OVER whole
        - sum(1 - own) OVER upwards / nullif(sum(1 - own) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY model_version, score_date),
        upwards AS (PARTITION BY model_version, score_date ORDER BY score)
)
SELECT model_version, score_date, sum(own)::BIGINT AS row_count,
    avg((score > 0.5)::INT) FILTER (own = 1) AS flagged_share,
    sum(1 - own)::BIGINT AS baseline_count, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY model_version, score_date
"""
