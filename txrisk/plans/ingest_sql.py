"""DuckDB SQL reference queries for transaction ingestion."""

_UNLABELLED_COLUMNS = ["step", "type", "amount", "nameOrig"]
_FIELD_TEXT = "nullif(line.fields[list_position(header.fields, '{0}')], '') AS {0}_text"

_PARSED_LINES = """
WITH split AS (
    SELECT file_id, line_no, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM txn_csv_lines WHERE line_text <> ''
), texts AS (
    SELECT line.file_id, line.line_no, header.fields AS names, line.fields, {texts}
    FROM split line LEFT JOIN split header ON header.file_id = line.file_id AND header.line_no = 1
    WHERE line.line_no > 1
), judged AS (
    SELECT *, CASE
        WHEN names IS NULL OR NOT list_has_all(names, {needed}) THEN 'header'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN step_text || type_text || nameOrig_text || isFraud_text IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(step_text, '[+-]?[0-9]+') OR try_cast(step_text AS INT) IS NULL
            OR isFraud_text NOT IN ('0', '1') THEN 'bad_value'
        WHEN amount_text <> 'NaN' AND NOT (
            regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(amount_text AS DOUBLE)), false)) THEN 'bad_value'
    END AS reject_reason
    FROM texts
)
SELECT file_id, line_no,
    if(reject_reason IS NULL, try_cast(step_text AS INT), NULL) AS step,
    if(reject_reason IS NULL, type_text, NULL) AS type,
    if(reject_reason IS NULL, try_cast(nullif(amount_text, 'NaN') AS DOUBLE), NULL) AS amount,
    if(reject_reason IS NULL, nameOrig_text, NULL) AS name_orig,
    if(reject_reason IS NULL, try_cast(isFraud_text AS INT), NULL) AS is_fraud,
    reject_reason
FROM judged
"""

PARSED_CSV_LINES = _PARSED_LINES.format(
    needed=[*_UNLABELLED_COLUMNS, "isFraud"],
    texts=", ".join(map(_FIELD_TEXT.format, [*_UNLABELLED_COLUMNS, "isFraud"])),
)

# Parse without requiring a label column, treating every line's label as 0.
UNLABELLED_CSV_LINES = _PARSED_LINES.format(
    needed=_UNLABELLED_COLUMNS,
    texts=", ".join(
        [*map(_FIELD_TEXT.format, _UNLABELLED_COLUMNS), "'0' AS isFraud_text"]
    ),
)

LATEST_MESSAGES = """
SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY feed_id DESC) = 1
"""

MERGED_TRANSACTIONS = f"""
SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount)
FROM (
    SELECT tx_id, step, type, amount, name_orig, is_fraud, feed_id,
        if(tx_id IN (SELECT tx_id FROM account_txns), 'updated', 'inserted') AS change_kind
    FROM ({LATEST_MESSAGES})
    UNION ALL
    SELECT tx_id, step, type, amount, name_orig, is_fraud, NULL, 'kept'
    FROM account_txns WHERE tx_id NOT IN (SELECT tx_id FROM txn_feed)
)
"""
