"""Feature and score drift metrics that do not require labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import utc_date
from txrisk.functions.numbers import input_number
from txrisk.functions.planning import constant_array
from txrisk.functions.scores import is_flagged
from txrisk.operators.classification import filter_valid_scores
from txrisk.operators.ordered import find_chunk_boundaries, add_running_totals
from txrisk.operators.profiling import unpivot_features
from txrisk.schema import NUMERIC_INPUTS
from txrisk.session import materialize


def feature_drift(features: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each input's population stability index (PSI), training features vs. untyped records.

    Bins are logarithmic, with an extra bin for negative values. Every non-empty bin gets a
    pseudocount of 0.5 in both datasets, so the PSI stays finite when a bin appears in only one.
    """
    typed = records.select(*(input_number(name).alias(name) for name in NUMERIC_INPUTS))
    training = unpivot_features(features).withColumn("training", F.lit(True))
    scoring = unpivot_features(typed).withColumn("training", F.lit(False))
    bin_counts = (
        training.unionByName(scoring)
        .filter("value IS NOT NULL")
        .groupBy(
            "feature", F.expr("if(value < 0, -1, floor(2 * ln(1 + value))) AS bin")
        )
        .agg(
            F.expr("count_if(training) AS training"),
            F.expr("count_if(NOT training) AS scoring"),
        )
    )

    def smoothed_proportion(count_col: str) -> Column:
        smoothed = F.col(count_col) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    psi_expr = (
        "if(sum(training) > 0 AND sum(scoring) > 0, sum((q - p) * ln(q / p)), null)"
    )
    feature_names = features.sparkSession.tvf.explode(
        constant_array(NUMERIC_INPUTS, "string")
    )
    return (
        bin_counts.withColumns(
            {"p": smoothed_proportion("training"), "q": smoothed_proportion("scoring")}
        )
        .unionByName(feature_names.toDF("feature"), allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.expr("coalesce(sum(training), 0) AS training_count"),
            F.expr("coalesce(sum(scoring), 0) AS scoring_count"),
            F.expr(psi_expr).alias("stability_index"),
        )
    )


def score_drift(score_log: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each day's scores from a trailing baseline."""
    group_cols = ["model_version", "score_date"]
    daily_counts = materialize(
        filter_valid_scores(score_log)
        .select(
            "tx_id", "model_version", utc_date("scored_at").alias("scored_on"), "score"
        )
        .distinct()
        .groupBy("model_version", "scored_on", "score")
        .count()
    )
    boundaries = find_chunk_boundaries(daily_counts, ["model_version"], ["score"])
    # Each day's scores count toward that day and the baselines of the next baseline_days days.
    comparison_counts = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {baseline_days})) AS age"
    ).selectExpr(
        "model_version",
        "date_add(scored_on, age) AS score_date",
        "score",
        "if(age = 0, count, 0) AS own",
        "if(age > 0, count, 0) AS baseline",
    )
    cdf_diff = "abs(try_divide(own_so_far, own_total) - try_divide(baseline_so_far, baseline_total))"
    flagged_count = F.sum(F.when(is_flagged("score"), F.col("own")).otherwise(0))
    return (
        add_running_totals(
            comparison_counts, group_cols, "score", ["own", "baseline"], cuts=boundaries
        )
        .filter("own_total > 0")
        .groupBy(group_cols)
        .agg(
            F.sum("own").alias("row_count"),
            (flagged_count / F.sum("own")).alias("flagged_share"),
            F.sum("baseline").alias("baseline_count"),
            F.expr(f"max({cdf_diff}) AS ks_distance"),
        )
    )
