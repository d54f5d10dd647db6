"""Column names and schemas shared across the library."""

from pyspark.sql.types import StructType

SEED = 21

ACCOUNT_COL = "name_orig"
LABEL_COL = "is_fraud"
CATEGORY_COL = "type"

# Model input features, in the order the model expects them.
NUMERIC_INPUTS = (
    "amount",
    "amount_log",
    "tx_count_2h",
    "tx_count_6h",
    "tx_avg_amt_2h",
    "tx_sum_amt_6h",
    "tx_max_amt_2h",
    "hours_since_last_tx",
    "tx_count_so_far",
    "is_returning_user",
)
MODEL_INPUTS = (CATEGORY_COL, *NUMERIC_INPUTS)

TRANSACTION_FIELDS = ("step", CATEGORY_COL, "amount", ACCOUNT_COL, LABEL_COL)
FEATURE_COLUMNS = ("tx_id", "step", ACCOUNT_COL, *MODEL_INPUTS)

FEATURE_SCHEMA = (
    "tx_id bigint, step int, name_orig string, type string, amount double, amount_log double, "
    "tx_count_2h bigint, tx_count_6h bigint, tx_avg_amt_2h double, tx_sum_amt_6h double, "
    "tx_max_amt_2h double, hours_since_last_tx double, tx_count_so_far bigint, "
    "is_returning_user int, is_fraud int"
)

# Read schemas for the standard tables. The underlying files may contain additional columns.
TABLE_SCHEMAS = {
    "account_txns": (
        "tx_id bigint, step int, type string, amount double, name_orig string, "
        "name_dest string, is_fraud int"
    ),
    "txn_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "txn_feed": (
        "feed_id bigint, tx_id bigint, sent_at timestamp, step int, type string, amount double, "
        "name_orig string, is_fraud int"
    ),
    "score_requests": (
        "request_id bigint, received_at timestamp, caller string, return_proba boolean, body string"
    ),
    "batch_records": "record_id bigint, caller string, "
    + ", ".join(f"{name} string" for name in MODEL_INPUTS),
    "score_history": "tx_id bigint, model_version string, scored_at timestamp, score double",
    "request_log": (
        "log_id bigint, logged_at timestamp, pod string, http_method string, route string, "
        "status_code int, duration_ms double, request_bytes bigint, response_bytes bigint"
    ),
    "model_artifacts": (
        "model_version string, model_kind string, deployed_at timestamp, "
        "feature_names array<string>, type_categories array<string>"
    ),
    "model_nodes": (
        "model_version string, tree_no int, node_no int, feature string, threshold double, "
        "left_types array<string>, missing_left boolean, left_no int, right_no int, "
        "leaf_value double"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names
