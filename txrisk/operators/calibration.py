"""Probability calibration and calibration metrics for model scores.

Class weights inflate a model's scores well above the true fraud probability. These operators take
a DataFrame of scored rows and group it by ``model_version``.
"""

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from txrisk.operators.ordered import CHUNK_COL, find_chunk_boundaries
from txrisk.operators.ranking import score_counts
from txrisk.schema import LABEL_COL
from txrisk.session import (
    broadcast_if_small,
    collect_at_most,
    materialize,
    pickle_module_by_value,
)
from txrisk.sources.tables import create_literal_df

pickle_module_by_value(__name__)

VERSION_COL = "model_version"
MAX_VERSIONS = 10_000

# Clip scores away from 0 and 1 to keep their log-odds finite.
_CLIPPED_SCORE = "least(greatest(score, 0.000001d), 0.999999d)"
_LOG_ODDS = f"ln({_CLIPPED_SCORE} / (1 - {_CLIPPED_SCORE}))"

LOGISTIC_FITS_SCHEMA = "model_version string, row_count bigint, slope double, intercept double, calibrated_loss double"

_MAX_NEWTON_PASSES = 200
_LOOKUP_BINS = 1_024


def calibration_bins(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean score and fraud rate per equal-width bin, plus expected calibration error."""
    version_window = Window.partitionBy(VERSION_COL)
    weighted_error = F.expr("abs(mean_score - fraud_rate) * row_count")
    calibration_error = F.sum(weighted_error).over(version_window) / F.sum(
        "row_count"
    ).over(version_window)
    return (
        scored.groupBy(
            VERSION_COL,
            F.expr(f"int(least({num_bins - 1}, floor({num_bins} * score))) AS bin_no"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.sum(LABEL_COL).alias("frauds"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL_COL).alias("fraud_rate"),
        )
        .withColumn("calibration_error", calibration_error)
    )


def fit_isotonic_calibration(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a least-squares isotonic (non-decreasing) regression of label on score.

    Returns the step function, as one row per step with its starting ``score``, and the fitted
    value at every distinct score.

    The pool adjacent violators algorithm (PAVA) can merge blocks in any order, so each score range
    is pooled independently and only a version's remaining blocks go to a single task. These have
    distinct fraud rates, which bounds their number at ``O(n ** (2/3))`` for ``n`` rows.
    """
    counts = score_counts(scored, [VERSION_COL])
    chunked = find_chunk_boundaries(counts, [VERSION_COL], ["score"]).assign(
        counts.selectExpr(
            VERSION_COL, "score", "frauds + non_frauds AS row_count", "frauds"
        )
    )
    levels = materialize(
        chunked.groupBy(VERSION_COL, CHUNK_COL)
        .applyInPandas(_pool_chunk, chunked.schema)
        .groupBy(VERSION_COL)
        .applyInPandas(
            _compute_block_levels,
            f"{VERSION_COL} string, score double, {CHUNK_COL} int, level double",
        )
    )
    steps = levels.groupBy(VERSION_COL, "level").agg(F.min("score").alias("score"))
    # Sort each block's level just before its first score and forward-fill it to the next block.
    fill_window = Window.partitionBy(VERSION_COL, CHUNK_COL).orderBy(
        "score", F.asc_nulls_last("level")
    )
    fitted = (
        chunked.unionByName(levels, allowMissingColumns=True)
        .withColumn("calibrated_probability", F.max("level").over(fill_window))
        .where("level IS NULL")
        .drop(CHUNK_COL, "level")
    )
    return (
        steps.selectExpr(VERSION_COL, "score", "level AS calibrated_probability"),
        fitted,
    )


def fit_logistic_calibration(scored: DataFrame) -> DataFrame:
    """Fit a logistic regression (``slope`` and ``intercept``) on the score log-odds per version.

    Both are null if no finite optimum exists, e.g. when the classes are separable. All versions are
    fitted together by Newton's method, with one aggregation over the distinct scores per iteration.
    """
    points = score_counts(scored, [VERSION_COL]).withColumn("x", F.expr(_LOG_ODDS))
    overlap_expr = """min(if(frauds > 0, x, null)) < max(if(non_frauds > 0, x, null))
        AND min(if(non_frauds > 0, x, null)) < max(if(frauds > 0, x, null)) AS overlap"""
    count_exprs = ("sum(frauds) AS frauds", "sum(non_frauds) AS non_frauds")
    summary = points.groupBy(VERSION_COL).agg(
        *map(F.expr, (overlap_expr, *count_exprs))
    )
    version_stats = collect_at_most(
        summary, MAX_VERSIONS, "model versions to calibrate"
    )

    solvers = {
        row[VERSION_COL]: _NewtonSolver(
            np.array([0.0, np.log(row.frauds / row.non_frauds)])
        )
        for row in version_stats
        if row.overlap
    }
    for _ in range(_MAX_NEWTON_PASSES):
        trial_params = {
            version: solver.trial()
            for version, solver in solvers.items()
            if not solver.converged
        }
        if not trial_params:
            break
        for evaluation in _loss_and_derivatives(points, trial_params):
            solvers[evaluation[VERSION_COL]].update(evaluation)
    else:
        raise ArithmeticError("The logistic calibration did not converge")

    def build_result_row(row: Row) -> tuple:
        solver = solvers.get(row[VERSION_COL])
        optimum = (*solver.trial(), solver.loss) if solver else (None, None, None)
        return row[VERSION_COL], row.frauds + row.non_frauds, *optimum

    return create_literal_df(
        scored.sparkSession, map(build_result_row, version_stats), LOGISTIC_FITS_SCHEMA
    )


def apply_isotonic(scored: DataFrame, steps: DataFrame, output_col: str) -> DataFrame:
    """Add scores calibrated by ``fit_isotonic_calibration`` steps; null for unfitted versions.

    Scores below a version's first step get that step's value. Each step is exploded into the
    narrow score bins it overlaps, which turns the range lookup into an equi-join.
    """
    score_window = Window.partitionBy(VERSION_COL).orderBy("score")
    bin_sql = f"int(floor(least({{}}, 1) * {_LOOKUP_BINS}))".format
    intervals = steps.select(
        F.col(VERSION_COL).alias("step_version"),
        F.when(F.row_number().over(score_window) == 1, 0.0)
        .otherwise(F.col("score"))
        .alias("low"),
        F.lead("score", default=2.0).over(score_window).alias("high"),
        F.col("calibrated_probability").alias(output_col),
    ).withColumn(
        "bin", F.expr(f"explode(sequence({bin_sql('low')}, {bin_sql('high')}))")
    )
    join_condition = F.expr(
        f"{VERSION_COL} = step_version AND {bin_sql('score')} = bin AND low <= score AND score < high"
    )
    return scored.join(broadcast_if_small(intervals), join_condition, "left").select(
        *scored.columns, output_col
    )


def apply_logistic(scored: DataFrame, fits: DataFrame, output_col: str) -> DataFrame:
    """Add scores calibrated by ``fit_logistic_calibration`` fits; null for unfitted versions."""
    coefficients = broadcast_if_small(fits.select(VERSION_COL, "slope", "intercept"))
    probability = F.expr(f"1 / (1 + exp(-(slope * {_LOG_ODDS} + intercept)))")
    return scored.join(coefficients, VERSION_COL, "left").select(
        *scored.columns, probability.alias(output_col)
    )


def compare_calibrations(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compute Brier scores on ``holdout_df`` for the raw scores and both calibration methods.

    Isotonic calibration always scores best on its training data, but may not on held-out data.
    """
    steps, _ = fit_isotonic_calibration(train_df)
    calibrated = apply_isotonic(holdout_df, steps, "isotonic")
    calibrated = apply_logistic(
        calibrated, fit_logistic_calibration(train_df), "logistic"
    )
    score_cols = {"raw": "score", "isotonic": "isotonic", "logistic": "logistic"}
    brier_exprs = (
        f"avg(pow({column} - {LABEL_COL}, 2)) AS {method}_brier"
        for method, column in score_cols.items()
    )
    return calibrated.groupBy(VERSION_COL).agg(
        F.count("*").alias("held_out_rows"), *map(F.expr, brier_exprs)
    )


@dataclass
class _NewtonSolver:
    """Newton's method for a slope and an intercept, halving any step that increases the loss."""

    best: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = np.inf
    converged: bool = False

    def trial(self) -> list[float]:
        return (self.best + self.step).tolist()

    def update(self, evaluation: Row) -> None:
        if evaluation.loss > self.loss + 1e-13:
            self.step /= 2
            return
        gradient = np.array([evaluation.d_slope, evaluation.d_intercept])
        hessian = np.array(
            [[evaluation.h_xx, evaluation.h_x], [evaluation.h_x, evaluation.h_1]]
        )
        self.best, self.loss = self.best + self.step, evaluation.loss
        self.step = -np.linalg.lstsq(hessian, gradient)[0]
        # Convergence is quadratic, so only rounding error remains after a step this small.
        self.converged = np.abs(self.step).max() <= 1e-6 * max(
            1, np.abs(self.best).max()
        )


def _loss_and_derivatives(
    points: DataFrame, trial_params: dict[str, list[float]]
) -> list[Row]:
    params_by_version = F.create_map(
        *(F.lit(item) for pair in trial_params.items() for item in pair)
    )
    terms = {
        "loss": "size * (greatest(z, 0) + log1p(exp(-abs(z)))) - frauds * z",
        "d_slope": "(size * p - frauds) * x",
        "d_intercept": "size * p - frauds",
        "h_xx": "size * p * (1 - p) * x * x",
        "h_x": "size * p * (1 - p) * x",
        "h_1": "size * p * (1 - p)",
    }
    return (
        points.withColumn("trial", params_by_version[F.col(VERSION_COL)])
        .where("trial IS NOT NULL")
        .selectExpr("*", "frauds + non_frauds AS size", "trial[0] * x + trial[1] AS z")
        .withColumn("p", F.expr("1 / (1 + exp(-z))"))
        .groupBy(VERSION_COL)
        .agg(
            *(
                F.expr(f"sum({term}) / sum(size) AS {name}")
                for name, term in terms.items()
            )
        )
        .collect()
    )


def _assign_pava_blocks(points: pd.DataFrame) -> np.ndarray:
    """Pool adjacent violators over points sorted by score and return each point's block index."""
    sums = np.stack([points.frauds, points.row_count, np.ones(len(points), np.int64)])
    # Pool runs of non-increasing fraud rate in bulk while each pass removes at least 10% of blocks.
    while sums.size:
        run_starts = np.flatnonzero(np.diff(sums[0] / sums[1], prepend=-1) > 0)
        if len(run_starts) > 0.9 * sums.shape[1]:
            break
        sums = np.add.reduceat(sums, run_starts, axis=1)

    blocks: list[tuple[int, int, int]] = []
    for frauds, row_count, length in sums.T.tolist():
        while blocks and blocks[-1][0] * row_count >= frauds * blocks[-1][1]:
            previous = blocks.pop()
            frauds, row_count, length = (
                frauds + previous[0],
                row_count + previous[1],
                length + previous[2],
            )
        blocks.append((frauds, row_count, length))
    return np.repeat(np.arange(len(blocks)), [length for *_, length in blocks])


def _pool_chunk(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("score")
    aggregations = dict.fromkeys(points.columns, "first") | {
        "row_count": "sum",
        "frauds": "sum",
    }
    return points.groupby(_assign_pava_blocks(points)).agg(aggregations)


def _compute_block_levels(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("score")
    pooled = blocks.groupby(_assign_pava_blocks(blocks))[
        ["frauds", "row_count"]
    ].transform("sum")
    return blocks[[VERSION_COL, "score", CHUNK_COL]].assign(
        level=pooled.frauds / pooled.row_count
    )
