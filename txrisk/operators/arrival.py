"""Point-in-time features, computed only from the transactions an online scorer has received.

A transaction's features use only rows with an equal or lower ``step`` and a lower ``tx_id``. A
single window cannot enforce both orderings, so rows are split into late and on-time. A row is
*late* if its account already had a higher step when it arrived. For on-time rows, the vast
majority, the orderings agree and regular windows suffice. Only late rows take the more expensive
path that compares both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.activity import (
    SUMMARY_EXPRS,
    TotalsExprs,
    merge_amount_aggregates,
    window_amount_aggregates,
    add_summary_columns,
    aggregate_hourly_totals,
    summary_aggregates,
)
from txrisk.operators.features import (
    WINDOW_HOURS,
    MAX_WINDOW_HOURS,
    derive_inputs,
    filter_valid_transactions,
)
from txrisk.operators.ordered import (
    CHUNK_COL,
    ChunkBoundaries,
    preceding_rows_window,
    find_chunk_boundaries,
)
from txrisk.schema import ACCOUNT_COL
from txrisk.session import broadcast_if_small, materialize, shuffle_partitions

_DIGIT_BITS = 3
_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1


def features_on_arrival(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Add model features to each valid transaction as of its arrival.

    ``history`` holds hourly totals of all previously received transactions, with any number of
    rows per account and hour. High-volume accounts are split into chunks of consecutive arrivals,
    each seeded with its prior hourly totals. ``transactions`` is scanned multiple times.
    """
    valid_df = filter_valid_transactions(transactions)
    min_step, max_step = (
        step or 0 for step in valid_df.agg(F.min("step"), F.max("step")).first()
    )
    accounts = broadcast_if_small(valid_df.select(ACCOUNT_COL).distinct())
    prior_totals = aggregate_hourly_totals(
        history.filter(F.col("step") <= max_step),
        SUMMARY_EXPRS,
        merge_up_to=F.lit(min_step - MAX_WINDOW_HOURS),
    ).join(accounts, ACCOUNT_COL, "semi")

    boundaries = find_chunk_boundaries(valid_df, [ACCOUNT_COL], ["tx_id"])
    arrivals = boundaries.assign(add_summary_columns(valid_df))
    entries = arrivals.unionByName(
        _prior_totals_per_chunk(arrivals, prior_totals, boundaries),
        allowMissingColumns=True,
    )
    # Every window below is partitioned within a chunk, so they share this one shuffle. An explicit
    # partition count prevents coalescing by byte size, which underestimates the compute cost.
    entries = entries.repartition(
        shuffle_partitions(valid_df.sparkSession), ACCOUNT_COL, CHUNK_COL
    )

    # Prior totals have a null tx_id, so they sort first, ordered by hour.
    arrival_window = preceding_rows_window([ACCOUNT_COL, CHUNK_COL], ["tx_id", "step"])
    entries = entries.withColumns(
        {
            "rows_before": F.sum(SUMMARY_EXPRS.rows).over(arrival_window),
            "last_step": F.max("step").over(arrival_window),
        }
    ).withColumn("_late", F.expr("coalesce(step < last_step, false)"))
    late_df = _add_lifetime_stats(entries.filter("_late"), min_step, max_step).select(
        entries.columns
    )
    activity = _add_trailing_windows(entries.filter("NOT _late").union(late_df))
    return derive_inputs(activity.filter("tx_id IS NOT NULL"), transactions.columns)


def _prior_totals_per_chunk(
    arrivals: DataFrame, prior_totals: DataFrame, boundaries: ChunkBoundaries
) -> DataFrame:
    """Return, for each chunk, the account's hourly totals over all rows that arrived before it."""
    prior_totals = materialize(boundaries.assign(prior_totals, tx_id=F.lit(_FIRST_ID)))
    if not boundaries:
        return prior_totals

    is_chunked = F.col(ACCOUNT_COL).isin(boundaries.groups())
    carryover = (
        arrivals.filter(is_chunked)
        .groupBy(ACCOUNT_COL, "step", (F.col(CHUNK_COL) + 1).alias(CHUNK_COL))
        .agg(*summary_aggregates(SUMMARY_EXPRS))
    )
    deltas = prior_totals.filter(is_chunked).unionByName(carryover)
    hour_window = Window.partitionBy(ACCOUNT_COL, "step").orderBy(CHUNK_COL)
    running_totals = [
        F.sum(SUMMARY_EXPRS.rows).over(hour_window),
        *window_amount_aggregates(hour_window, SUMMARY_EXPRS, "hour").values(),
    ]
    valid_until = F.coalesce(
        F.lead(CHUNK_COL).over(hour_window) - 1, F.col("_last_piece")
    )
    chunk_totals = (
        boundaries.assign(deltas, "_last_piece", tx_id=F.lit(_LAST_ID))
        .filter(f"{CHUNK_COL} <= _last_piece")
        .withColumns(dict(zip(SUMMARY_EXPRS, running_totals)) | {"_until": valid_until})
        .select(
            ACCOUNT_COL,
            "step",
            *SUMMARY_EXPRS,
            F.explode(F.sequence(CHUNK_COL, "_until")).alias(CHUNK_COL),
        )
    )
    return materialize(chunk_totals).unionByName(prior_totals.filter(~is_chunked))


def _add_lifetime_stats(df: DataFrame, min_step: int, max_step: int) -> DataFrame:
    """Compute ``rows_before`` and ``last_step`` over earlier rows with an equal or lower step.

    Uses a radix decomposition: one hour is less than another exactly when they share a prefix and
    its next digit is lower. Each digit therefore gets one window, partitioned by the higher-order
    digits. The cost is logarithmic in the time span and independent of how late the rows are.
    """
    num_bits = max(1, (max_step - min_step).bit_length())
    hour_offset = f"bigint(step) - ({min_step})"
    df = df.withColumns({"rows_before": F.expr("0L"), "last_step": F.expr("int(null)")})
    for shift in range(0, num_bits, _DIGIT_BITS):
        digit = F.expr(
            f"int(shiftright({hour_offset}, {shift}) & {2**_DIGIT_BITS - 1})"
        )
        prefix = F.expr(f"shiftright({hour_offset}, {shift + _DIGIT_BITS})")
        df = df.withColumns({"_digit": digit, "_above": prefix}).withColumns(
            {
                "rows_before": F.col("rows_before")
                + _aggregate_lower_digits("count", shift == 0),
                "last_step": F.greatest(
                    "last_step", _aggregate_lower_digits("max", shift == 0)
                ),
            }
        )
    return df


def _aggregate_lower_digits(agg_func: str, inclusive: bool) -> Column:
    """Compute a running aggregate of steps below each digit value, then index by the row's digit."""
    window = preceding_rows_window([ACCOUNT_COL, CHUNK_COL, "_above"], ["tx_id"])
    comparison = "<=" if inclusive else "<"
    agg_exprs = (
        f"{agg_func}(if(_digit {comparison} {d}, step, null))"
        for d in range(2**_DIGIT_BITS)
    )
    return F.get(
        F.array(*(F.expr(agg_expr).over(window) for agg_expr in agg_exprs)), "_digit"
    )


def _add_trailing_windows(entries: DataFrame) -> DataFrame:
    """Add trailing window aggregates and include on-time rows in late rows' lifetime stats.

    An on-time row is visible to every row in a later hour. A late row is visible only to rows that
    arrived after it, so it is replicated into each hour whose window covers it and ordered by
    arrival within that hour.
    """
    age_expr = f"explode(sequence(0, if(_late, {MAX_WINDOW_HOURS - 1}, 0))) AS _age"
    exploded = entries.selectExpr("*", age_expr).withColumn(
        "_hour", F.expr("bigint(step) + _age")
    )
    range_window = Window.partitionBy(ACCOUNT_COL, CHUNK_COL).orderBy("_hour")
    preceding_window = preceding_rows_window(
        [ACCOUNT_COL, CHUNK_COL], ["_hour", "tx_id"]
    )
    same_hour_window = Window.partitionBy(ACCOUNT_COL, CHUNK_COL, "_hour").orderBy(
        "tx_id"
    )

    def filter_totals(condition: str) -> TotalsExprs:
        return TotalsExprs(
            *(f"if({condition}, {column}, null)" for column in SUMMARY_EXPRS)
        )

    on_time = filter_totals("NOT _late")
    merged_aggs = {}
    partial_aggs = {
        "rows_on_time": F.expr(f"sum({on_time.rows})").over(preceding_window),
        "step_on_time": F.expr("max(if(_late, null, step))").over(preceding_window),
    }
    for hours in WINDOW_HOURS:
        partial_aggs |= window_amount_aggregates(
            range_window.rangeBetween(1 - hours, -1), on_time, f"before_{hours}h"
        )
        partial_aggs |= window_amount_aggregates(
            same_hour_window, filter_totals(f"_age < {hours}"), f"hour_{hours}h"
        )
        merged_aggs |= merge_amount_aggregates(
            f"hour_{hours}h", f"before_{hours}h", into=f"{hours}h"
        )
    merged_aggs["rows_before"] = F.expr(
        "zeroifnull(rows_before) + if(_late, zeroifnull(rows_on_time), 0)"
    )
    merged_aggs["last_step"] = F.expr(
        "if(_late, greatest(last_step, step_on_time), last_step)"
    )
    return (
        exploded.withColumns(partial_aggs).filter("_age = 0").withColumns(merged_aggs)
    )
