"""DuckDB SQL reference queries for account features. Window frames are written as self-joins."""

from txrisk.plans.ingest_sql import (
    LATEST_MESSAGES,
    MERGED_TRANSACTIONS,
    UNLABELLED_CSV_LINES,
)
from txrisk.schema import NUMERIC_INPUTS

_VALID_TRANSACTIONS_TEMPLATE = """
SELECT tx_id, step, name_orig, type, if(isfinite(amount), amount, NULL) AS amount, is_fraud
FROM {} WHERE name_orig IS NOT NULL AND step IS NOT NULL
"""

VALID_HISTORY = _VALID_TRANSACTIONS_TEMPLATE.format("account_txns")

# Aggregate each row ``a`` of ``rows`` with the ``history`` rows ``b`` that satisfy ``precede``.
_FEATURES_TEMPLATE = """
WITH rows AS ({rows}), history AS ({history}),
seen AS (
    SELECT a.tx_id, a.step::BIGINT - b.step AS age, b.amount AS other, true AS earlier
    FROM rows a JOIN history b ON a.name_orig = b.name_orig AND b.step <= a.step AND ({precede})
    UNION ALL
    SELECT tx_id, 0, amount, false FROM rows
), totals AS (
    SELECT tx_id,
        count(other) FILTER (age < 2) AS tx_count_2h,
        count(other) FILTER (age < 6) AS tx_count_6h,
        avg(other) FILTER (age < 2) AS tx_avg_amt_2h,
        sum(other) FILTER (age < 6) AS tx_sum_amt_6h,
        max(other) FILTER (age < 2) AS tx_max_amt_2h,
        coalesce(min(age) FILTER (earlier), -1)::DOUBLE AS hours_since_last_tx,
        count(*) - 1 AS tx_count_so_far,
        (count(*) > 1)::INT AS is_returning_user
    FROM seen GROUP BY tx_id
)
SELECT tx_id, step, name_orig, type, amount,
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log, totals.* EXCLUDE (tx_id), is_fraud
FROM rows JOIN totals USING (tx_id)
"""

_PRECEDES_IN_EVENT_TIME = "b.step < a.step OR b.tx_id < a.tx_id"

HISTORY_FEATURES = _FEATURES_TEMPLATE.format(
    rows=VALID_HISTORY, history="FROM rows", precede=_PRECEDES_IN_EVENT_TIME
)

LABELLED_FEATURES = (
    f"FROM ({HISTORY_FEATURES}) WHERE type IS NOT NULL AND is_fraud IN (0, 1)"
)

FEATURES_ON_ARRIVAL = _FEATURES_TEMPLATE.format(
    rows=VALID_HISTORY, history="FROM rows", precede="b.tx_id < a.tx_id"
)

REFRESHED_FEATURES = _FEATURES_TEMPLATE.format(
    rows=_VALID_TRANSACTIONS_TEMPLATE.format(f"({MERGED_TRANSACTIONS})"),
    history="FROM rows",
    precede=_PRECEDES_IN_EVENT_TIME,
)

# CSV export lines, with their row number in input order as ``tx_id``.
NUMBERED_LINES = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no) AS tx_id, * FROM ({UNLABELLED_CSV_LINES})
"""
EXPORT_FEATURES = _FEATURES_TEMPLATE.format(
    rows=_VALID_TRANSACTIONS_TEMPLATE.format(f"({NUMBERED_LINES})"),
    history="FROM rows",
    precede=_PRECEDES_IN_EVENT_TIME,
)

_NEW_TRANSACTIONS = (
    f"(FROM ({LATEST_MESSAGES}) WHERE tx_id NOT IN (SELECT tx_id FROM account_txns))"
)
NEW_TRANSACTION_FEATURES = f"""
SELECT * EXCLUDE (is_fraud)
FROM ({_FEATURES_TEMPLATE.format(rows=_VALID_TRANSACTIONS_TEMPLATE.format(_NEW_TRANSACTIONS), history=VALID_HISTORY, precede="true")})
"""

_HISTORY_DEPENDENT_INPUTS = [
    name for name in NUMERIC_INPUTS if name not in ("amount", "amount_log")
]
FEATURES_FROM_STATE = f"""
SELECT * EXCLUDE (late) REPLACE ({", ".join(f"if(late, NULL, {n}) AS {n}" for n in _HISTORY_DEPENDENT_INPUTS)}),
    if(late, 'before_account_state', NULL) AS reject_reason
FROM (
    SELECT *, EXISTS (FROM account_txns WHERE name_orig = new.name_orig AND step > new.step) AS late
    FROM ({NEW_TRANSACTION_FEATURES}) new
)
"""


def _hourly_array_sql(agg_func: str) -> str:
    exprs = (
        f"{agg_func}(amount) FILTER (step + {lag} = last_step)"
        for lag in range(5, -1, -1)
    )
    return f"[{', '.join(exprs)}]"


ACCOUNT_STATE = f"""
SELECT name_orig, count(*) AS tx_total, last_step, {_hourly_array_sql("count")} AS hourly_counts,
    {_hourly_array_sql("sum")} AS hourly_sums, {_hourly_array_sql("max")} AS hourly_maxes
FROM (
    SELECT name_orig, step::BIGINT AS step, amount,
        max(step) OVER (PARTITION BY name_orig) AS last_step
    FROM ({VALID_HISTORY})
)
GROUP BY name_orig, last_step
"""

_LONG_WINDOW_COLUMNS = ", ".join(
    f"{agg_func}(b.amount) FILTER (a.step::BIGINT - b.step < {hours}) AS tx_{name}_{hours}h"
    for hours in (24, 168)
    for agg_func, name in dict(
        count="count", sum="sum_amt", avg="avg_amt", max="max_amt"
    ).items()
)

DAY_AND_WEEK_FEATURES = f"""
WITH placed AS ({VALID_HISTORY})
SELECT a.tx_id, {_LONG_WINDOW_COLUMNS}
FROM placed a JOIN placed b ON a.name_orig = b.name_orig AND b.step <= a.step
    AND (b.step < a.step OR b.tx_id <= a.tx_id)
GROUP BY a.tx_id
"""

ORDERED_HISTORY = f"""
SELECT tx_id, name_orig, step, step::BIGINT * 3600 AS tx_seconds,
    row_number() OVER (ORDER BY name_orig, step, tx_id) - 1 AS sort_position
FROM ({VALID_HISTORY})
"""

_COMPACT_TYPES = {
    "amount": "FLOAT",
    "amount_log": "FLOAT",
    "tx_count_2h": "SMALLINT",
    "tx_count_6h": "SMALLINT",
    "tx_avg_amt_2h": "FLOAT",
    "tx_sum_amt_6h": "FLOAT",
    "tx_max_amt_2h": "FLOAT",
    "hours_since_last_tx": "FLOAT",
    "tx_count_so_far": "INT",
    "is_returning_user": "TINYINT",
    "is_fraud": "TINYINT",
}
_CASTS = {
    name: f"try_cast(wide.{name} AS {dtype})" for name, dtype in _COMPACT_TYPES.items()
}

COMPACT_INPUTS = f"""
SELECT tx_id, type, {", ".join(f"{cast} AS {name}" for name, cast in _CASTS.items())},
    {" OR ".join(f"(wide.{name} IS NOT NULL AND {cast} IS NULL)" for name, cast in _CASTS.items())}
        AS overflowed
FROM ({LABELLED_FEATURES}) wide
"""

LATE_ROW_SKEW = f"""
WITH placed AS ({VALID_HISTORY})
SELECT a.tx_id,
    count(*) FILTER (b.tx_id > a.tx_id) AS unseen_rows,
    count(b.amount) AS tx_count_6h,
    count(b.amount) FILTER (b.tx_id <= a.tx_id) AS live_count_6h,
    sum(b.amount) AS tx_sum_amt_6h,
    sum(b.amount) FILTER (b.tx_id <= a.tx_id) AS live_sum_amt_6h
FROM placed a JOIN placed b ON a.name_orig = b.name_orig
    AND b.step BETWEEN a.step::BIGINT - 5 AND a.step AND (b.step < a.step OR b.tx_id <= a.tx_id)
GROUP BY a.tx_id
HAVING unseen_rows > 0
"""
