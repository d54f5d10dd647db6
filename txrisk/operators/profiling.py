"""Data profiling and quality checks for transactions and their features before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import day_number
from txrisk.functions.numbers import finite_or_null
from txrisk.functions.planning import constant_array
from txrisk.functions.scores import has_label
from txrisk.operators.features import filter_valid_transactions
from txrisk.operators.ordered import add_running_totals
from txrisk.schema import ACCOUNT_COL, CATEGORY_COL, LABEL_COL, NUMERIC_INPUTS
from txrisk.session import broadcast_if_small, materialize

# A quantile sketch's rank error is at most the number of values divided by this.
SKETCH_ACCURACY = 4_000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Bins are 0.4% wide. Fewer than 400,000 of them cover the entire range of doubles.
_BINS_PER_LOG_UNIT = 256


def unpivot_features(features: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the numeric inputs into ``feature`` and ``value`` columns, retaining ``keep_cols``."""
    values = [F.expr(f"double({name}) AS {name}") for name in NUMERIC_INPUTS]
    return features.select(*keep_cols, *values).unpivot(
        list(keep_cols), NUMERIC_INPUTS, "feature", "value"
    )


def quality_report(transactions: DataFrame) -> DataFrame:
    """Count the rows that would break or distort features and labels, by day and issue type."""
    # A row is late if its id exceeds the minimum id of any later step. There is one cutoff per hour.
    later_steps = Window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    late_cutoffs = transactions.groupBy("step").agg(
        F.min(F.min("tx_id")).over(later_steps).alias("deadline")
    )
    row_checks = {"no_label": ~has_label(), "frauds": F.col(LABEL_COL) == 1}
    row_checks["late_rows"] = F.expr("tx_id > deadline")
    deduplicated = (
        transactions.join(broadcast_if_small(late_cutoffs), "step", "left")
        .groupBy("step", CATEGORY_COL, "amount", ACCOUNT_COL, "name_dest")
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(check).alias(n) for n, check in row_checks.items()),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return deduplicated.groupBy(day_number().alias("day_no")).agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(F.isnull(ACCOUNT_COL)).alias("no_account"),
        count_rows_where(F.isnull(CATEGORY_COL)).alias("no_type"),
        count_rows_where(finite_or_null("amount").isNull()).alias("no_amount"),
        count_rows_where(finite_or_null("amount") < 0).alias("negative_amount"),
        *(F.sum(name).alias(name) for name in row_checks),
        F.expr("sum(copies - 1) AS repeated_rows"),
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Compute counts, range, mean, exact median and standard deviation per class and numeric input.

    The first pass builds a fine-grained logarithmic histogram, which gives the moments and locates
    the bins containing the median. The second pass sorts only the values in those bins.
    """
    group_cols = [LABEL_COL, "feature"]
    labelled = materialize(
        features.filter(has_label()).select(LABEL_COL, *NUMERIC_INPUTS)
    )
    log_bin = F.expr(f"floor(sign(value) * log1p(abs(value)) * {_BINS_PER_LOG_UNIT})")
    values = unpivot_features(labelled, [LABEL_COL]).withColumn("bin", log_bin)

    group_window = Window.partitionBy(group_cols)
    bin_stats = (
        F.expr(f"{f}(value) AS {f}") for f in ("count", "min", "max", "sum", "var_pop")
    )
    bins = materialize(
        values.groupBy(*group_cols, "bin")
        .agg(F.count_if(F.isnull("value")).alias("nulls"), *bin_stats)
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - F.col("count")
        )
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn("mean", F.try_divide(F.sum("sum").over(group_window), "size"))
    )

    lower_rank = "(size + 1) DIV 2"
    upper_rank = "size DIV 2 + 1"
    median_bins = bins.filter(
        f"below + count >= {lower_rank} AND below < {upper_rank}"
    ).select(
        *group_cols, "bin", "size", F.min("below").over(group_window).alias("skipped")
    )
    # The broadcast side has at most two bins per class and input.
    median_candidates = values.join(F.broadcast(median_bins), [*group_cols, "bin"])
    counts = materialize(
        median_candidates.groupBy(*group_cols, "size", "skipped", "value").count()
    )
    value_at_rank = "min(if(skipped + count_so_far >= {}, value, null))".format
    medians = (
        add_running_totals(counts, group_cols, "value", ["count"])
        .groupBy(group_cols)
        .agg(
            F.expr(
                f"{value_at_rank(lower_rank)} / 2 + {value_at_rank(upper_rank)} / 2 AS median_value"
            )
        )
    )

    sum_of_squares = "sum(count * (var_pop + pow(try_divide(sum, count) - mean, 2)))"
    summary = bins.groupBy(group_cols).agg(
        F.sum("count").alias("value_count"),
        F.sum("nulls").alias("null_count"),
        F.min("min").alias("min_value"),
        F.max("max").alias("max_value"),
        F.max("mean").alias("mean_value"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(count))) AS stddev_value"),
    )
    stat_cols = (f"{name}_value" for name in ("min", "max", "mean", "median", "stddev"))
    profile = summary.join(medians, group_cols, "left")
    return profile.select(*group_cols, "value_count", "null_count", *stat_cols)


def feature_quantiles(features: DataFrame, num_bins: int = 256) -> DataFrame:
    """Approximate the inner edges of ``num_bins`` equal-frequency bins for each numeric input."""
    quantile_levels = constant_array(
        (edge / num_bins for edge in range(1, num_bins)), "double"
    )
    return (
        unpivot_features(features)
        .groupBy("feature")
        .agg(
            F.percentile_approx("value", quantile_levels, SKETCH_ACCURACY).alias(
                "edges"
            ),
            F.count("value").alias("value_count"),
        )
        .select(
            "feature", F.posexplode("edges").alias("place", "edge_value"), "value_count"
        )
        .selectExpr("feature", "place + 1 AS edge_no", "edge_value", "value_count")
    )


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct account counts.

    One pass builds a HyperLogLog sketch per day. Windows then merge the sketches, one row per day.
    """
    daily_sketches = (
        filter_valid_transactions(transactions)
        .groupBy(day_number().alias("day_no"))
        .agg(
            F.count("*").alias("tx_count"),
            # Hash first, because the sketch ignores the empty string.
            F.hll_sketch_agg(F.xxhash64(ACCOUNT_COL), _HLL_BITS).alias("sketch"),
        )
    )

    def estimate_accounts_since(frame_start: int) -> Column:
        window = Window.orderBy("day_no").rangeBetween(frame_start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "day_no",
        "tx_count",
        F.hll_sketch_estimate("sketch").alias("accounts_day"),
        estimate_accounts_since(-6).alias("accounts_week"),
        estimate_accounts_since(Window.unboundedPreceding).alias("accounts_so_far"),
    )


def hot_accounts(transactions: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the accounts with at least ``1 / inverse_support`` of all rows that have an account.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, with no false
    negatives. A second pass counts only those, so the many small accounts are never shuffled.
    """
    accounts = transactions.select(ACCOUNT_COL).dropna()
    candidates = accounts.freqItems([ACCOUNT_COL], 1 / (2 * inverse_support)).first()[0]
    return (
        accounts.groupBy(
            F.when(F.col(ACCOUNT_COL).isin(candidates), F.col(ACCOUNT_COL)).alias(
                ACCOUNT_COL
            )
        )
        .agg(F.count("*").alias("estimated_rows"))
        .agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("estimated_rows").alias("total"),
        )
        .selectExpr("inline(counts)", "total AS total_rows")
        .filter(
            f"{ACCOUNT_COL} IS NOT NULL AND estimated_rows * {inverse_support} >= total_rows"
        )
    )
