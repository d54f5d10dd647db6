"""Trailing window aggregates of account activity as of each transaction.

An account's rows are ordered by hour (``step``) and then by arrival. A row's ``w``-hour window
frame consists of three parts that are computed separately and then merged:

* the preceding ``w - 1`` full hours, a range frame that Spark evaluates once per hour;
* the preceding rows in the same hour, a running aggregate;
* the current row.

The cost is therefore linear in the row count, however many rows share an hour. Nothing is ever
subtracted, so a very large amount causes no rounding error in later frames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txrisk.functions.numbers import sum_ignore_nulls
from txrisk.operators.ordered import (
    CHUNK_COL,
    ChunkBoundaries,
    preceding_rows_window,
    find_chunk_boundaries,
)
from txrisk.schema import ACCOUNT_COL
from txrisk.session import broadcast_if_small, materialize


class TotalsExprs(NamedTuple):
    """SQL expressions for a history entry's row count and its amount count, sum and maximum."""

    rows: str
    count: str
    sum: str
    max: str


TRANSACTION_EXPRS = TotalsExprs("1L", "bigint(amount IS NOT NULL)", "amount", "amount")
SUMMARY_EXPRS = TotalsExprs("row_count", "amount_count", "amount_sum", "amount_max")

# A range frame re-aggregates its rows for every hour, so wider frames run over hourly totals.
_MAX_ROW_FRAME_WIDTH = 12

HOURLY_TOTALS_SCHEMA = (
    "name_orig string, step int, row_count bigint, amount_count bigint, amount_sum double, "
    "amount_max double"
)


def summary_aggregates(totals: TotalsExprs) -> list[Column]:
    """Return aggregates that reduce a group to one row with the ``SUMMARY_EXPRS`` columns."""
    agg_funcs = ("sum", "sum", "sum", "max")
    return [
        F.expr(f"{f}({value}) AS {name}")
        for f, value, name in zip(agg_funcs, totals, SUMMARY_EXPRS)
    ]


def add_summary_columns(transactions: DataFrame) -> DataFrame:
    """Add the ``SUMMARY_EXPRS`` columns so that transactions can be unioned with hourly totals."""
    return transactions.withColumns(
        dict(zip(SUMMARY_EXPRS, map(F.expr, TRANSACTION_EXPRS)))
    )


def aggregate_hourly_totals(
    df: DataFrame,
    totals: TotalsExprs = TRANSACTION_EXPRS,
    merge_up_to: Column | None = None,
) -> DataFrame:
    """Aggregate to one summary row per account and hour.

    Hours up to ``merge_up_to`` are compacted into a single row with the latest of their steps.
    Later transactions need no finer detail about hours outside their window frames.
    """
    hour = F.col("step") if merge_up_to is None else F.greatest("step", merge_up_to)
    grouped = df.groupBy(ACCOUNT_COL, hour.alias("_hour"))
    return grouped.agg(F.max("step").alias("step"), *summary_aggregates(totals)).drop(
        "_hour"
    )


def window_amount_aggregates(
    window: WindowSpec, totals: TotalsExprs, suffix: str
) -> dict[str, Column]:
    """Return ``count_<suffix>``, ``sum_<suffix>`` and ``max_<suffix>`` of amounts over a window."""
    return {
        f"count_{suffix}": F.expr(f"sum({totals.count})").over(window),
        f"sum_{suffix}": F.expr(f"sum({totals.sum})").over(window),
        f"max_{suffix}": F.expr(f"max({totals.max})").over(window),
    }


def merge_amount_aggregates(left: str, right: str, into: str) -> dict[str, Column]:
    """Merge the ``window_amount_aggregates`` columns of two parts of a window frame."""
    return {
        f"count_{into}": sum_ignore_nulls(f"count_{left}", f"count_{right}"),
        f"sum_{into}": sum_ignore_nulls(f"sum_{left}", f"sum_{right}"),
        f"max_{into}": F.greatest(f"max_{left}", f"max_{right}"),
    }


def add_trailing_activity(
    transactions: DataFrame,
    widths: Sequence[int],
    arrival_cols: Sequence[str] = ("tx_id",),
    history: DataFrame | None = None,
) -> DataFrame:
    """Add trailing account aggregates to each transaction, along with some intermediate columns.

    The aggregates are ``rows_before``, ``last_step`` and, for each width, ``count_<w>h``,
    ``sum_<w>h`` and ``max_<w>h``. ``history`` holds hourly totals of rows not in ``transactions``.

    Each row is shuffled once: by account, or by account, hour and chunk if the account is too
    large for one task or a window frame is wide.
    """
    df, totals = transactions, TRANSACTION_EXPRS
    if history is not None:
        df = add_summary_columns(transactions).unionByName(
            history, allowMissingColumns=True
        )
        totals = SUMMARY_EXPRS

    boundaries = find_chunk_boundaries(
        transactions, [ACCOUNT_COL], ["step", *arrival_cols]
    )
    if max(widths) > _MAX_ROW_FRAME_WIDTH:
        with_totals = _add_preceding_totals_chunked(
            df, totals, widths, arrival_cols, boundaries
        )
    elif boundaries:
        is_skewed = F.col(ACCOUNT_COL).isin(boundaries.groups())
        regular = _add_preceding_totals(
            df.filter(~is_skewed), totals, widths, arrival_cols
        )
        skewed = _add_preceding_totals_chunked(
            df.filter(is_skewed), totals, widths, arrival_cols, boundaries
        )
        with_totals = regular.unionByName(skewed.select(regular.columns))
    else:
        with_totals = _add_preceding_totals(df, totals, widths, arrival_cols)

    if history is not None:
        with_totals = with_totals.filter(F.col(arrival_cols[0]).isNotNull())
    return _include_current_amount(with_totals, widths)


def point_in_time_activity(
    history: DataFrame, incoming: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Like ``add_trailing_activity``, but look up each transaction independently in hourly totals.

    An incoming transaction is ordered after all history in its hour and ignores other incoming
    ones. Those with the same account and hour share their preceding totals, so the windows process
    only one summary row and one lookup row per hour, regardless of account volume.
    """
    incoming = materialize(incoming)
    accounts = broadcast_if_small(incoming.select(ACCOUNT_COL).distinct())
    # Spark pushes this join below the hourly aggregation if and only if it is a broadcast join.
    history = history.join(accounts, ACCOUNT_COL, "semi")
    lookup_keys = incoming.select(
        ACCOUNT_COL, "step", F.lit(True).alias("_question")
    ).distinct()
    combined = history.unionByName(lookup_keys, allowMissingColumns=True)
    prior_totals = _add_preceding_totals(
        combined, SUMMARY_EXPRS, widths, ["_question"]
    ).filter("_question")
    return _include_current_amount(
        incoming.join(prior_totals, [ACCOUNT_COL, "step"]), widths
    )


def _add_preceding_totals(
    df: DataFrame,
    totals: TotalsExprs,
    widths: Sequence[int],
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Add totals of the preceding rows over all history, the current hour and the trailing hours."""
    account_window = preceding_rows_window([ACCOUNT_COL], ["step", *arrival_cols])
    columns = {
        "rows_before": F.expr(f"sum({totals.rows})").over(account_window),
        "last_step": F.expr(f"max(if({totals.rows} > 0, step, null))").over(
            account_window
        ),
    }
    for width in widths:
        if width > 1:
            range_window = (
                Window.partitionBy(ACCOUNT_COL)
                .orderBy("step")
                .rangeBetween(1 - width, -1)
            )
            columns |= window_amount_aggregates(
                range_window, totals, f"before_{width}h"
            )
    hour_window = preceding_rows_window([ACCOUNT_COL, "step"], arrival_cols)
    columns |= window_amount_aggregates(hour_window, totals, "hour")
    # Cast to bigint so that the frame boundary cannot overflow at the lowest steps.
    widened = df.withColumn("step", F.col("step").cast("bigint"))
    return widened.withColumns(columns).withColumn("step", F.col("step").cast("int"))


def _add_preceding_totals_chunked(
    df: DataFrame,
    totals: TotalsExprs,
    widths: Sequence[int],
    arrival_cols: Sequence[str],
    boundaries: ChunkBoundaries,
) -> DataFrame:
    """Like ``_add_preceding_totals``, but pre-aggregate by hour and chunk to handle account skew."""
    chunk_keys = [ACCOUNT_COL, "step", CHUNK_COL]
    df = boundaries.assign(df)
    chunk_totals = df.groupBy(*chunk_keys).agg(*summary_aggregates(totals))
    prior_totals = _add_preceding_totals(
        chunk_totals, SUMMARY_EXPRS, widths, [CHUNK_COL]
    ).drop(*SUMMARY_EXPRS)

    chunk_window = preceding_rows_window(chunk_keys, arrival_cols)
    chunk_aggs = window_amount_aggregates(chunk_window, totals, "cell")
    chunk_aggs["rows_cell"] = F.expr(f"sum({totals.rows})").over(chunk_window)
    merged_aggs = merge_amount_aggregates("hour", "cell", into="hour") | {
        "rows_before": sum_ignore_nulls("rows_before", "rows_cell"),
        "last_step": F.expr("if(rows_cell > 0, step, last_step)"),
    }
    # The window output is already partitioned and sorted as a sort-merge join requires.
    return (
        df.withColumns(chunk_aggs)
        .join(prior_totals.hint("merge"), chunk_keys)
        .withColumns(merged_aggs)
    )


def _include_current_amount(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    current_hour_aggs = {
        "count_1h": F.expr(f"coalesce(count_hour, 0) + {TRANSACTION_EXPRS.count}"),
        "sum_1h": sum_ignore_nulls("sum_hour", "amount"),
        "max_1h": F.greatest("max_hour", "amount"),
        "rows_before": F.expr("coalesce(rows_before, 0)"),
    }
    trailing_aggs = {}
    for width in set(widths) - {1}:
        trailing_aggs |= merge_amount_aggregates(
            f"before_{width}h", "1h", into=f"{width}h"
        )
    return df.withColumns(current_hour_aggs).withColumns(trailing_aggs)
