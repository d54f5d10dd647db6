"""DuckDB SQL reference query for the class weights."""

CLASS_WEIGHTS = """
WITH sizes AS (
    SELECT is_fraud, 70 * count(*) // 100 AS train_rows
    FROM account_txns WHERE is_fraud IN (0, 1) GROUP BY is_fraud HAVING train_rows > 0
)
SELECT is_fraud, train_rows,
    if(is_fraud = 0, 1, coalesce((SELECT train_rows FROM sizes WHERE is_fraud = 0), 0) / train_rows)
        AS boosting_weight,
    (SELECT avg(train_rows) FROM sizes) / train_rows AS balanced_weight
FROM sizes
"""
