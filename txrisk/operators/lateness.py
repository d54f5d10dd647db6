"""Measure the training-serving skew caused by late-arriving transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.features import MAX_WINDOW_HOURS, filter_valid_transactions
from txrisk.operators.ordered import add_running_totals
from txrisk.schema import ACCOUNT_COL
from txrisk.session import materialize


def late_row_skew(transactions: DataFrame) -> DataFrame:
    """Return the transactions whose 6-hour window contains rows that arrived after them.

    Reports the window's count and sum both at training time and at the time of arrival.
    """
    valid_transactions = filter_valid_transactions(transactions).select(
        "tx_id", ACCOUNT_COL, "step", "amount"
    )
    is_older = "step < frame_step"
    agg_exprs = {
        "older_rows": f"count_if({is_older})",
        "older_count": f"count(if({is_older}, amount, null))",
        "own_count": f"count(if({is_older}, null, amount))",
        "older_sum": f"coalesce(sum(if({is_older}, amount, null)), 0)",
        "own_sum": f"coalesce(sum(if({is_older}, null, amount)), 0)",
    }
    # Rows that arrived before any row of the window's last hour share a null key, which sorts first.
    arrival_key = F.expr("if(tx_id < first_id, null, tx_id) AS tx_id")
    window_rows = materialize(
        valid_transactions.join(
            _windows_with_late_rows(valid_transactions), [ACCOUNT_COL, "step"]
        )
        .groupBy(ACCOUNT_COL, "frame_step", arrival_key)
        .agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
    )
    return (
        add_running_totals(
            window_rows, [ACCOUNT_COL, "frame_step"], "tx_id", list(agg_exprs)
        )
        .filter("older_rows = 0 AND older_rows_so_far < older_rows_total")
        .selectExpr(
            "tx_id",
            "older_rows_total - older_rows_so_far AS unseen_rows",
            "older_count_total + own_count_so_far AS tx_count_6h",
            "older_count_so_far + own_count_so_far AS live_count_6h",
            "if(tx_count_6h > 0, older_sum_total + own_sum_so_far, null) AS tx_sum_amt_6h",
            "if(live_count_6h > 0, older_sum_so_far + own_sum_so_far, null) AS live_sum_amt_6h",
        )
    )


def _windows_with_late_rows(transactions: DataFrame) -> DataFrame:
    """Return a row per ``step`` of each window with late rows; ``frame_step`` is its last hour."""
    preceding_hours = (
        Window.partitionBy(ACCOUNT_COL)
        .orderBy("frame_step")
        .rangeBetween(1 - MAX_WINDOW_HOURS, -1)
    )
    explode_steps_sql = (
        f"explode(sequence(frame_step - {MAX_WINDOW_HOURS - 1}, frame_step)) AS step"
    )
    return (
        transactions.groupBy(
            ACCOUNT_COL, F.col("step").cast("bigint").alias("frame_step")
        )
        .agg(F.min("tx_id").alias("first_id"), F.max("tx_id").alias("last_id"))
        .withColumn("last_older_id", F.max("last_id").over(preceding_hours))
        .filter("last_older_id > first_id")
        .selectExpr(ACCOUNT_COL, "frame_step", "first_id", explode_steps_sql)
    )
