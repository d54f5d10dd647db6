"""Metrics for how well scores rank fraudulent transactions above legitimate ones.

The input is a table of scored rows, as in ``classification``. Rows are pre-aggregated by distinct
score, so ties add no cost, and groups are chunked by score range, so none has to fit in one task.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions.planning import constant_array
from txrisk.operators.ordered import (
    CHUNK_COL,
    preceding_rows_window,
    find_chunk_boundaries,
    add_running_totals,
)
from txrisk.schema import LABEL_COL, SEED
from txrisk.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

CLASS_COUNTS = ("frauds", "non_frauds")

# Fixed, so that the random draws do not depend on the size of the cluster.
_RESAMPLE_CHUNK_ROWS = 100_000


def score_counts(
    scored: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``frauds`` and ``non_frauds`` per group and distinct score, and materialize the result."""
    frauds = F.expr(f"count_if({LABEL_COL} = 1) AS frauds")
    non_frauds = F.expr(f"count_if({LABEL_COL} = 0) AS non_frauds")
    return materialize(
        scored.groupBy(*group_by, "score").agg(frauds, non_frauds, *extra_aggs)
    )


def roc_auc(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and the exact ``auc`` per group.

    Tied pairs count as half. The AUC is null for a group with only one class.
    """
    return auc_from_counts(score_counts(scored, group_by), group_by)


def auc_from_counts(
    counts: DataFrame, group_by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from the output of ``score_counts``, also summing ``sum_cols``."""
    chunked = find_chunk_boundaries(counts, group_by, ["score"]).assign(counts)
    ties = chunked.withColumn("wins", F.expr("frauds * (non_frauds / 2)"))
    return auc_from_chunks(
        _merge_ranges(ties, [*group_by, CHUNK_COL], "score", sum_cols),
        group_by,
        sum_cols,
    )


def auc_from_chunks(
    chunks: DataFrame, group_by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from one row per score range, indexed in ascending order by ``CHUNK_COL``.

    Each row holds the range's class counts and ``wins``, its number of concordant pairs.
    """
    auc = F.expr("try_divide(wins, double(frauds) * non_frauds)")
    return (
        _merge_ranges(chunks, group_by, CHUNK_COL, sum_cols)
        .withColumn("auc", auc)
        .drop("wins")
    )


def score_curves(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    return _cumulative_counts_by_threshold(scored, group_by).selectExpr(
        *group_by,
        "score AS threshold",
        "frauds_so_far AS true_positives",
        "non_frauds_so_far AS false_positives",
        "try_divide(frauds_so_far, frauds_total) AS true_positive_rate",
        "try_divide(non_frauds_so_far, non_frauds_total) AS false_positive_rate",
        "frauds_so_far / (frauds_so_far + non_frauds_so_far) AS alert_precision",
    )


def average_precision(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the area under the precision-recall curve, without interpolation."""
    precision = "frauds_so_far / (frauds_so_far + non_frauds_so_far)"
    return (
        _cumulative_counts_by_threshold(scored, group_by)
        .groupBy(*group_by)
        .agg(
            F.sum("frauds").alias("frauds"),
            F.expr("sum(frauds) / sum(frauds + non_frauds) AS fraud_share"),
            F.expr(
                f"try_divide(sum(frauds * ({precision})), sum(frauds)) AS average_precision"
            ),
        )
    )


def thresholds_for_budgets(
    scored: DataFrame,
    group_by: Sequence[str],
    budgets_per_mille: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Find the lowest threshold that keeps the false positive rate within each budget."""
    within_budget = "1000 * non_frauds_so_far <= budget_per_mille * non_frauds_total"
    true_positives = f"max(if({within_budget}, frauds_so_far, 0))"
    return (
        _cumulative_counts_by_threshold(scored, group_by)
        .withColumn("budget_per_mille", F.explode(F.lit(list(budgets_per_mille))))
        .groupBy(*group_by, "budget_per_mille")
        .agg(
            F.expr(f"min(if({within_budget}, score, null)) AS threshold"),
            F.expr(f"{true_positives} AS true_positives"),
            F.expr(
                f"max(if({within_budget}, non_frauds_so_far, 0)) AS false_positives"
            ),
            F.expr(f"try_divide({true_positives}, max(frauds_total)) AS fraud_recall"),
        )
    )


def approx_roc_auc(
    scored: DataFrame, group_by: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute ``auc_estimate`` from a quantile sketch per class, in one pass without sorting scores.

    Each class is approximated by evenly spaced quantiles. This shifts its CDF by at most half their
    spacing plus the sketch's error, and the AUC by at most the sum of the two classes' shifts, so
    ``max_error`` holds for any score distribution.
    """
    num_quantiles = round(2 / max_error)
    quantile_levels = constant_array(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )
    sketches = scored.groupBy(*group_by, LABEL_COL).agg(
        F.count("*").alias("size"),
        F.percentile_approx("score", quantile_levels, 4 * num_quantiles).alias(
            "points"
        ),
    )
    quantile_counts = (
        sketches.select(
            *group_by, LABEL_COL, "size", F.posexplode("points").alias("place", "score")
        )
        .groupBy(*group_by, F.col("score").alias(CHUNK_COL))
        .agg(
            F.expr(f"count_if({LABEL_COL} = 1) AS frauds"),
            F.expr(f"count_if({LABEL_COL} = 0) AS non_frauds"),
            F.expr(f"sum(if(place = 0 AND {LABEL_COL} = 1, size, 0)) AS fraud_rows"),
            F.expr(f"sum(if(place = 0 AND {LABEL_COL} = 0, size, 0)) AS other_rows"),
        )
        .withColumn("wins", F.expr("frauds * (non_frauds / 2)"))
    )
    return auc_from_chunks(
        quantile_counts, group_by, ["fraud_rows", "other_rows"]
    ).selectExpr(
        *group_by,
        "fraud_rows AS frauds",
        "other_rows AS non_frauds",
        "auc AS auc_estimate",
    )


def auc_interval(
    scored: DataFrame,
    group_by: Sequence[str],
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact ``auc`` and its percentile bootstrap bounds ``auc_low`` and ``auc_high``.

    Uses the Poisson bootstrap: a resample draws each row a Poisson(1) number of times, so every
    score range is resampled independently, in one pass for all resamples.
    """
    counts = score_counts(scored, group_by)
    chunked = find_chunk_boundaries(
        counts, group_by, ["score"], _RESAMPLE_CHUNK_ROWS
    ).assign(counts)
    chunk_keys = [*group_by, CHUNK_COL]

    def resample(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, key[-1]])
        return _bootstrap_chunk(chunk, resamples, rng).assign(
            **dict(zip(chunk_keys, key))
        )

    resample_schema = StructType.fromDDL(
        "resample int, frauds bigint, non_frauds bigint, wins double"
    )
    schema = StructType([*chunked.select(chunk_keys).schema, *resample_schema])
    aucs = auc_from_chunks(
        chunked.groupBy(chunk_keys).applyInPandas(resample, schema),
        [*group_by, "resample"],
    )
    tail_probability = (1 - confidence) / 2
    resampled_auc = F.expr("if(resample > 0, auc, null)")
    return aucs.groupBy(*group_by).agg(
        F.expr("max(if(resample = 0, auc, null)) AS auc"),
        F.percentile(resampled_auc, tail_probability).alias("auc_low"),
        F.percentile(resampled_auc, 1 - tail_probability).alias("auc_high"),
    )


def _bootstrap_chunk(
    chunk: pd.DataFrame, resamples: int, rng: np.random.Generator
) -> pd.DataFrame:
    """Compute a chunk's class counts and concordant pairs per resample; 0 is the original data."""
    counts = chunk.sort_values("score")[list(CLASS_COUNTS)].to_numpy()
    # Merge adjacent fraud-free scores: they rank alike, and a sum of Poisson draws is also Poisson.
    has_fraud = counts[:, 0] > 0
    merged_counts = np.add.reduceat(
        counts, np.flatnonzero(has_fraud | np.r_[True, has_fraud[:-1]])
    )
    rows = []
    for resample_id in range(resamples + 1):
        frauds, non_frauds = (
            rng.poisson(merged_counts) if resample_id else merged_counts
        ).T
        concordant_pairs = np.sum(frauds * (np.cumsum(non_frauds) - non_frauds / 2))
        rows.append((resample_id, frauds.sum(), non_frauds.sum(), concordant_pairs))
    return pd.DataFrame(rows, columns=["resample", *CLASS_COUNTS, "wins"])


def _cumulative_counts_by_threshold(
    scored: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    return add_running_totals(
        score_counts(scored, group_by), group_by, "score", CLASS_COUNTS, descending=True
    )


def _merge_ranges(
    ranges: DataFrame, group_by: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent score ranges, counting each fraud as concordant with lower ranges' non-frauds."""
    concordant_pairs = F.expr(
        "sum(wins + double(frauds) * coalesce(non_frauds_below, 0)) AS wins"
    )
    return (
        ranges.withColumn(
            "non_frauds_below",
            F.sum("non_frauds").over(preceding_rows_window(group_by, [order_by])),
        )
        .groupBy(*group_by)
        .agg(
            *(F.sum(name).alias(name) for name in (*CLASS_COUNTS, *sum_cols)),
            concordant_pairs,
        )
    )
