"""DuckDB SQL reference queries for exact profiling of the transaction history and its features."""

from txrisk.plans.features_sql import HISTORY_FEATURES
from txrisk.plans.validation_sql import TYPED_RECORDS
from txrisk.schema import NUMERIC_INPUTS

DAY_NO = "(floor((step::BIGINT - 1) / 24) + 1)::INT"

_UNPIVOT_FEATURES = f"""unnest({list(NUMERIC_INPUTS)}) AS feature,
    unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_INPUTS)}]) AS value"""

FEATURE_VALUES = f"SELECT is_fraud, {_UNPIVOT_FEATURES} FROM ({HISTORY_FEATURES})"

QUALITY_REPORT = f"""
SELECT {DAY_NO} AS day_no, count(*) AS row_count,
    count(*) FILTER (name_orig IS NULL) AS no_account,
    count(*) FILTER (type IS NULL) AS no_type,
    count(*) FILTER (amount IS NULL OR NOT isfinite(amount)) AS no_amount,
    count(*) FILTER (isfinite(amount) AND amount < 0) AS negative_amount,
    count(*) FILTER (is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS no_label,
    count(*) FILTER (is_fraud = 1) AS frauds,
    count(*) FILTER (highest_step > step) AS late_rows,
    count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (
    SELECT *, max(step) OVER (ORDER BY tx_id) AS highest_step, row_number() OVER (
        PARTITION BY step, type, amount, name_orig, name_dest ORDER BY tx_id) AS copy_no
    FROM account_txns
)
GROUP BY day_no
"""

FEATURE_PROFILE = f"""
SELECT is_fraud, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    median(value) AS median_value, stddev_pop(value) AS stddev_value
FROM ({FEATURE_VALUES}) WHERE is_fraud IN (0, 1) GROUP BY is_fraud, feature
"""

STABILITY_INDEX = f"""
WITH sides AS (
    SELECT feature, value, true AS training FROM ({FEATURE_VALUES})
    UNION ALL SELECT {_UNPIVOT_FEATURES}, false FROM ({TYPED_RECORDS})
), bins AS (
    SELECT feature, count(*) FILTER (training) AS a, count(*) FILTER (NOT training) AS b
    FROM sides WHERE value IS NOT NULL
    GROUP BY feature, CASE WHEN value < 0 THEN -1 ELSE floor(2 * ln(1 + value)) END
), shares AS (
    SELECT *, (a + 0.5) / (sum(a) OVER one + 0.5 * count(*) OVER one) AS p,
        (b + 0.5) / (sum(b) OVER one + 0.5 * count(*) OVER one) AS q
    FROM bins WINDOW one AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(a), 0)::BIGINT AS training_count,
    coalesce(sum(b), 0)::BIGINT AS scoring_count,
    if(sum(a) > 0 AND sum(b) > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index
FROM (SELECT unnest({list(NUMERIC_INPUTS)}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
"""

HOT_ACCOUNTS = """
SELECT name_orig, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM account_txns WHERE name_orig IS NOT NULL GROUP BY name_orig
QUALIFY 200 * estimated_rows >= total_rows
"""
