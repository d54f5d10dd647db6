"""DuckDB SQL reference queries for validating and encoding scoring input."""

from txrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS

_NUMERIC_CAST_TEMPLATE = """CASE WHEN {0} = 'true' THEN 1 WHEN {0} = 'false' THEN 0
    WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"""

_NUMERIC_CASTS = ", ".join(
    f"{_NUMERIC_CAST_TEMPLATE.format(f'raw.{name}')} AS {name}"
    for name in NUMERIC_INPUTS
)
_CAST_FAILURES = ", ".join(
    f"if(raw.{name} <> '' AND ({_NUMERIC_CAST_TEMPLATE.format(f'raw.{name}')}) IS NULL, '{name}', NULL)"
    for name in NUMERIC_INPUTS
)
_TYPED_COLUMNS = f"* REPLACE ({_NUMERIC_CASTS}), [name FOR name IN [{_CAST_FAILURES}] IF name IS NOT NULL] AS unreadable"

SERVING_MODEL = "(FROM model_artifacts WHERE model_version = '0.1.0')"
KNOWN_TYPE = "coalesce(list_contains(type_categories, type), false)"

TYPED_RECORDS = f"SELECT {_TYPED_COLUMNS} FROM batch_records raw"

# Deduplicated requests. ``records`` is null if the request body is malformed.
PARSED_REQUESTS = """
WITH documents AS (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS valid FROM score_requests)
SELECT *, CASE WHEN json_type(valid, '$.records') = 'ARRAY'
    AND list_has_all(['OBJECT'], json_type(valid, '$.records[*]'))
    THEN json_extract(valid, '$.records[*]') END AS records
FROM documents
"""

# Extract a record's field as text. An unquoted NaN is treated as null.
_JSON_FIELD_TEXT = """nullif(record ->> '{0}', if(json_type(record, '$.{0}') = 'DOUBLE', 'NaN', NULL))"""

REQUEST_RECORDS = f"""
SELECT {_TYPED_COLUMNS}
FROM (
    SELECT request_id, record_no, json_keys(record) AS keys,
        if(json_type(record, '$.type') = 'VARCHAR', record ->> 'type', NULL) AS type,
        {", ".join(f"{_JSON_FIELD_TEXT.format(name)} AS {name}" for name in NUMERIC_INPUTS)}
    FROM (
        SELECT request_id, unnest(records) AS record, unnest(range(len(records)))::INT AS record_no
        FROM ({PARSED_REQUESTS})
    )
) raw
"""

UNPACKED_RECORDS = f"""
SELECT request_id, record_no, {", ".join(MODEL_INPUTS)},
    list_sort(list_distinct([key FOR key IN keys IF key NOT IN {MODEL_INPUTS}])) AS extra_keys
FROM ({REQUEST_RECORDS})
"""

# Each request, validated against the input contract of each stored model.
VALIDATED_REQUESTS = f"""
WITH contents AS (
    SELECT request_id, flatten(list(keys ORDER BY record_no)) AS keys, list(type) AS types,
        max(len(unreadable)) > 0 AS any_unreadable
    FROM ({REQUEST_RECORDS}) GROUP BY request_id
), judged AS (
    SELECT *, len(records)::INT AS record_count, CASE
        WHEN records IS NULL THEN 'malformed'
        WHEN len(records) = 0 THEN 'empty'
        WHEN NOT list_has_all(keys, feature_names) THEN 'missing_features'
        WHEN list_count(types) < len(types) OR NOT list_has_all(type_categories, types)
            THEN 'unknown_category'
        WHEN any_unreadable THEN 'not_numeric'
        ELSE 'ok' END AS outcome
    FROM ({PARSED_REQUESTS}) LEFT JOIN contents USING (request_id), model_artifacts
)
SELECT *, CASE WHEN outcome = 'ok' THEN 200
    WHEN outcome IN ('unknown_category', 'not_numeric') THEN 400 ELSE 422 END AS status_code
FROM judged
"""

ROUTED_REQUESTS = f"""
SELECT request_id, status_code, outcome, record_count
FROM ({VALIDATED_REQUESTS}) WHERE model_version = '0.1.0'
"""

MISSING_FEATURE_ERRORS = f"""
SELECT request_id, 'Missing required features' AS message,
    [name FOR name IN feature_names IF NOT list_contains(keys, name)] AS missing_features,
    feature_names AS expected_features,
    [key FOR key, place IN keys IF list_position(keys, key) = place] AS received_columns
FROM ({VALIDATED_REQUESTS}) WHERE model_version = '0.1.0' AND outcome = 'missing_features'
"""

VALIDATED_RECORDS = f"""
SELECT record_id, {", ".join(MODEL_INPUTS)},
    if({KNOWN_TYPE}, unreadable, list_prepend('type', unreadable)) AS bad_columns,
    {KNOWN_TYPE} AND len(unreadable) = 0 AS accepted
FROM ({TYPED_RECORDS}), {SERVING_MODEL}
"""

COERCION_REPORT = f"""
WITH texts AS (
    SELECT record_id, caller, unnest({list(NUMERIC_INPUTS)}) AS feature,
        unnest([{", ".join(NUMERIC_INPUTS)}]) AS given
    FROM batch_records
)
SELECT caller, feature, count(number) AS readable_count,
    count(*) FILTER (given IS NULL OR given = '') AS missing_count,
    count(*) FILTER (given <> '' AND number IS NULL) AS unreadable_count,
    arg_min(given, record_id) FILTER (given <> '' AND number IS NULL) AS first_bad_value
FROM (SELECT *, {_NUMERIC_CAST_TEMPLATE.format("given")} AS number FROM texts)
GROUP BY caller, feature
"""

_CONSISTENCY_RULES = {
    "wrong_log": "CASE WHEN amount > -1 THEN abs(amount_log - ln(1 + amount)) > 0.00001 END",
    "mean_above_max": "tx_avg_amt_2h > tx_max_amt_2h",
    "amount_above_max": "amount > tx_max_amt_2h",
    "counts_inverted": "tx_count_2h > tx_count_6h",
    "wrong_returning": "(tx_count_so_far > 0 AND is_returning_user <> 1)"
    " OR (tx_count_so_far <= 0 AND is_returning_user <> 0)",
    "wrong_recency": "(hours_since_last_tx = -1)::INT + (tx_count_so_far = 0)::INT = 1",
}

CALLER_AUDIT = f"""
SELECT caller, count(*) AS record_count,
    {", ".join(f"count(*) FILTER ({rule}) AS {name}" for name, rule in _CONSISTENCY_RULES.items())},
    count(*) FILTER ({" OR ".join(_CONSISTENCY_RULES.values())}) AS suspect_records
FROM ({TYPED_RECORDS}) GROUP BY caller
"""

VOCABULARY = """
SELECT type, (row_number() OVER (ORDER BY type) - 1)::INT AS type_code, count(*) AS row_count
FROM account_txns WHERE type IS NOT NULL GROUP BY type
"""

UNSEEN_TYPES = f"""
SELECT model_version, type, count(*) AS record_count, count(DISTINCT caller) AS caller_count,
    min(record_id) AS first_record_id
FROM batch_records, model_artifacts WHERE NOT {KNOWN_TYPE} GROUP BY model_version, type
"""

ENCODED_RECORDS = f"""
WITH vocabulary AS ({VOCABULARY})
SELECT record_id, coalesce(known.type_code, -1) AS type_code,
    [if(place = known.type_code, 1, 0)::DOUBLE FOR place IN range(size)]
        || [{", ".join(NUMERIC_INPUTS)}] AS one_hot_inputs
FROM ({TYPED_RECORDS}) LEFT JOIN vocabulary known USING (type),
    (SELECT count(*) AS size FROM vocabulary)
"""
