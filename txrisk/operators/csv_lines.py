"""Parse numbered lines from CSV exports with headers into typed transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.csv_text import field_value_sql, split_fields
from txrisk.functions.numbers import parse_decimal, parse_integer
from txrisk.schema import ACCOUNT_COL, CATEGORY_COL, LABEL_COL, TRANSACTION_FIELDS

# Maps each column used in training to its name in the CSV header.
HEADER_NAMES = {
    "step": "step",
    "type": "type",
    "amount": "amount",
    "name_orig": "nameOrig",
    "is_fraud": "isFraud",
}

LINE_KEY = ("file_id", "line_no")


def parse_lines(
    lines: DataFrame, keep: Sequence[str], with_label: bool, keep_text_if: Column | None
) -> DataFrame:
    """Parse each line into five typed fields using its file's header, or set ``reject_reason``.

    ``lines`` must have the ``keep`` columns, ``line_text``, and ``layout`` from ``with_layout``.
    Reject reasons, in order of precedence, are ``header``, ``field_count``, ``missing`` and
    ``bad_value``. The label is null unless ``with_label`` is set. ``line_text`` is retained only
    for rejected lines and lines whose fields match ``keep_text_if``.
    """
    required_cols = _required_columns(with_label)
    text_exprs = [
        f"{field_value_sql(f'get(fields, layout.{n})')} AS {n}_text"
        for n in required_cols
    ]
    text_exprs += [] if with_label else [f"string(null) AS {LABEL_COL}_text"]
    typed_cols = {
        "step": parse_integer("step_text"),
        CATEGORY_COL: F.col(f"{CATEGORY_COL}_text"),
        "amount": parse_decimal("amount_text"),
        ACCOUNT_COL: F.col(f"{ACCOUNT_COL}_text"),
        LABEL_COL: F.expr(f"CASE {LABEL_COL}_text WHEN '0' THEN 0 WHEN '1' THEN 1 END"),
    }
    has_missing_field = " OR ".join(
        f"{name}_text IS NULL" for name in required_cols if name != "amount"
    )
    reason_expr = f"""CASE
        WHEN layout IS NULL THEN 'header'
        WHEN field_count <> layout.field_count THEN 'field_count'
        WHEN {has_missing_field} THEN 'missing'
        WHEN step IS NULL OR {LABEL_COL} IS NULL AND {LABEL_COL}_text IS NOT NULL THEN 'bad_value'
        WHEN amount IS NULL AND amount_text <> 'NaN' THEN 'bad_value' END"""
    return (
        lines.withColumn("fields", split_fields("line_text"))
        .selectExpr(
            *keep, "line_text", "layout", "size(fields) AS field_count", *text_exprs
        )
        .withColumns(typed_cols)
        .withColumn("reject_reason", F.expr(reason_expr))
        .withColumn("keep_text", F.lit(False) if keep_text_if is None else keep_text_if)
        .selectExpr(
            *keep,
            *(
                f"if(reject_reason IS NULL, {name}, null) AS {name}"
                for name in TRANSACTION_FIELDS
            ),
            "reject_reason",
            "if(reject_reason IS NOT NULL OR keep_text, line_text, null) AS line_text",
        )
    )


def with_layout(headers: DataFrame, with_label: bool = True) -> DataFrame:
    """Replace ``header`` with a ``layout`` struct of ``field_count`` and required column indices.

    The layout is null if the header is missing a required column.
    """
    required_cols = _required_columns(with_label)
    index_exprs = ", ".join(
        f"int(array_position(names, '{header_name}')) - 1 AS {name}"
        for name, header_name in required_cols.items()
    )
    has_required_cols = " AND ".join(
        f"array_contains(names, '{header_name}')"
        for header_name in required_cols.values()
    )
    layout_expr = f"if({has_required_cols}, struct(size(names) AS field_count, {index_exprs}), null)"
    return (
        headers.withColumn("names", split_fields("header"))
        .withColumn(
            "names", F.expr(f"transform(names, name -> {field_value_sql('name')})")
        )
        .withColumn("layout", F.expr(layout_expr))
        .drop("header", "names")
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return transactions ``parse_lines`` accepted; ``file_id`` and ``line_no`` give input order."""
    return parsed.filter("reject_reason IS NULL").select(*LINE_KEY, *TRANSACTION_FIELDS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines ``parse_lines`` rejected, with their raw text and reject reason."""
    return parsed.filter("reject_reason IS NOT NULL").select(
        *LINE_KEY, "line_text", "reject_reason"
    )


def _required_columns(with_label: bool) -> dict[str, str]:
    return {
        name: header_name
        for name, header_name in HEADER_NAMES.items()
        if with_label or name != LABEL_COL
    }
