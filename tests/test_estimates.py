"""Test sketches, resampling and score calibration against brute-force reference results."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    mean_log_loss,
    pairwise_auc,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)
from txrisk.operators import calibration, profiling, ranking
from txrisk.plans import evaluation, monitoring
from txrisk.plans.evaluation_sql import LABELLED_SCORES
from txrisk.plans.features_sql import VALID_HISTORY
from txrisk.plans.monitoring_sql import LOGGED_REQUESTS
from txrisk.plans.profiling import approx_active_accounts, approx_feature_quantiles
from txrisk.plans.profiling_sql import DAY_NO, FEATURE_VALUES
from txrisk.schema import NUMERIC_INPUTS
from txrisk.sources.tables import create_literal_df

SCORED_SCHEMA = "model_version string, score double, is_fraud int"


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def versions(data):
    """The scores and labels of each model version."""
    groups = (
        run_sql(data, LABELLED_SCORES)
        .to_pandas()
        .sort_values("tx_id")
        .groupby("model_version")
    )
    return {
        version: (group.score.to_numpy(), group.is_fraud.to_numpy())
        for version, group in groups
    }


def compute_rank_error(values, estimate, quantile):
    """Return the distance from the quantile's target rank to the closest rank of ``estimate``."""
    ranks = np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-9, atol=0)) + 1
    return np.abs(ranks - quantile * len(values)).min()


def test_feature_quantiles(spark, data):
    values = run_sql(
        data, f"FROM ({FEATURE_VALUES}) WHERE value IS NOT NULL"
    ).to_pandas()
    edges = sorted(approx_feature_quantiles(spark, data).collect())
    assert {edge.feature for edge in edges} == set(NUMERIC_INPUTS)
    for feature, group in groupby(edges, itemgetter(0)):
        _, edge_numbers, edge_values, counts = zip(*group)
        feature_values = values.value[values.feature == feature].to_numpy()
        assert (edge_numbers, set(counts)) == (
            tuple(range(1, 256)),
            {len(feature_values)},
        )
        assert list(edge_values) == sorted(edge_values)
        for edge_no, value in zip(edge_numbers, edge_values):
            assert (
                compute_rank_error(feature_values, value, edge_no / 256)
                <= len(feature_values) / 1000 + 1
            )


def test_quantile_sketches_stay_accurate_when_merged_across_partitions(spark):
    ranks_df = spark.range(1, 50_001).repartition(12)
    features_df = ranks_df.selectExpr(*(f"id AS {name}" for name in NUMERIC_INPUTS))
    edges_df = profiling.feature_quantiles(features_df)
    assert edges_df.where("abs(edge_value - edge_no * 50000 / 256) > 51").count() == 0


def test_latency_percentiles(spark, data):
    durations = defaultdict(list)
    requests_sql = f"SELECT *, make_timestamp(micros)::DATE::VARCHAR AS day FROM ({LOGGED_REQUESTS})"
    for row in collect_rows(
        run_sql(data, f"{requests_sql} WHERE duration_ms IS NOT NULL")
    ):
        for period in (row["day"], "all"):
            durations[row["handler"], period].append(row["duration_ms"])

    actual = monitoring.approx_latency_percentiles(spark, data).collect()
    assert {row[:2]: row.request_count for row in actual} == {
        k: len(v) for k, v in durations.items()
    }
    for row in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert (
                compute_rank_error(durations[row[:2]], estimate, quantile)
                <= 0.002 * row.request_count + 1
            )


def test_active_accounts(spark, data):
    activity_sql = f"SELECT {DAY_NO} AS day_no, name_orig FROM ({VALID_HISTORY})"
    activity = run_sql(data, activity_sql).to_pandas()
    actual = approx_active_accounts(spark, data).collect()
    assert {
        row.day_no: row.tx_count for row in actual
    } == activity.day_no.value_counts().to_dict()
    for row in actual:
        for lookback_days, estimate in zip((0, 6, 10**6), row[2:]):
            in_window = activity.day_no.between(row.day_no - lookback_days, row.day_no)
            exact = activity[in_window].name_orig.nunique()
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approximate_auc(spark, data, versions):
    actual = evaluation.approx_roc_auc(spark, data).collect()
    assert {row.model_version for row in actual} == set(versions)
    for row in actual:
        scores, labels = versions[row.model_version]
        assert (row.frauds, row.non_frauds) == (labels.sum(), (1 - labels).sum())
        assert row.auc_estimate == pytest.approx(
            pairwise_auc(scores, labels), abs=0.002
        )


def test_approximate_auc_with_scores_skewed_toward_zero(spark):
    scored_df = spark.range(60_000).selectExpr(
        "'v' AS version",
        "int(id < 9000) AS is_fraud",
        "pow(rand(1), 40 - 25 * is_fraud) AS score",
    )
    exact = ranking.roc_auc(scored_df).first().auc
    estimate = ranking.approx_roc_auc(scored_df, ["version"]).first().auc_estimate
    assert estimate == pytest.approx(exact, abs=0.002)


def test_bootstrap_interval_matches_row_resampling(spark, data, versions, small_pieces):
    rng = np.random.default_rng(0)
    actual = collect_rows(evaluation.auc_bootstrap_interval(spark, data))
    assert {row["model_version"] for row in actual} == set(versions)
    for row in actual:
        scores, labels = versions[row["model_version"]]
        assert row["auc"] == pytest.approx(pairwise_auc(scores, labels))
        if row["auc"] is None:
            assert row["auc_low"] is row["auc_high"] is None
            continue
        resamples = rng.integers(len(scores), size=(3000, len(scores)))
        aucs = [
            auc
            for idx in resamples
            if (auc := pairwise_auc(scores[idx], labels[idx])) is not None
        ]
        lower_min, lower_max, upper_min, upper_max = np.percentile(
            aucs, [0.1, 10, 90, 99.9]
        )
        assert (
            lower_min <= row["auc_low"] <= lower_max
            and upper_min <= row["auc_high"] <= upper_max
        )
    assert_same_rows(evaluation.auc_bootstrap_interval(spark, data), actual)


def test_isotonic_calibration_matches_max_min_formula(
    spark, data, versions, small_pieces, output
):
    fitted = (
        evaluation.calibrate_scores_isotonic(spark, data, output)
        .sort("score")
        .toPandas()
    )
    calibration_map = (
        spark.read.parquet(f"{output}/calibration_map").toPandas().sort_values("score")
    )
    for version, (scores, labels) in versions.items():
        unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
        cum_rows, cum_frauds = (
            np.r_[0, np.cumsum(np.bincount(inverse_indices, w))] for w in (None, labels)
        )
        expected = [
            (
                (cum_frauds[i:] - cum_frauds[:i, None])
                / (cum_rows[i:] - cum_rows[:i, None])
            )
            .min(axis=1)
            .max()
            for i in range(1, len(cum_rows))
        ]
        actual, saved = (
            table[table.model_version == version] for table in (fitted, calibration_map)
        )
        assert (list(actual.score), list(actual.row_count)) == (
            list(unique_scores),
            list(np.diff(cum_rows)),
        )
        assert list(actual.calibrated_probability) == pytest.approx(expected)
        step_indices = np.searchsorted(saved.score, unique_scores, side="right") - 1
        assert list(saved.calibrated_probability.iloc[step_indices]) == pytest.approx(
            expected
        )


def test_logistic_calibration_converges_to_optimum(spark, data, versions):
    actual = evaluation.calibrate_scores_logistic(spark, data).collect()
    expected_counts = {
        version: len(scores) for version, (scores, _) in versions.items()
    }
    assert {row.model_version: row.row_count for row in actual} == expected_counts
    for row in actual:
        scores, labels = versions[row.model_version]
        if not labels.any():
            assert row[2:] == (None, None, None)
            continue
        clipped = np.clip(scores, 1e-6, 1 - 1e-6)
        logits = np.log(clipped / (1 - clipped))
        fitted = 1 / (1 + np.exp(-(row.slope * logits + row.intercept)))
        gradient = [np.mean(fitted - labels), np.mean((fitted - labels) * logits)]
        assert gradient == pytest.approx([0, 0], abs=1e-10)
        assert row.calibrated_loss == pytest.approx(
            mean_log_loss(fitted, labels), rel=1e-9
        )


def test_logistic_calibration_requires_overlapping_classes(spark):
    points = {
        "apart": [(0.1, 0), (0.9, 1)],
        "touching": [(0.1, 1), (0.5, 1), (0.5, 0), (0.9, 0)],
        "limited to one value": [(0.0, 0), (1e-8, 1), (1e-7, 0)],
        "barely overlapping": [(0.0, 0), (0.499, 1), (0.5, 0), (0.501, 1), (1.0, 1)],
    }
    rows = [(version, *point) for version, values in points.items() for point in values]
    result_df = calibration.fit_logistic_calibration(
        create_literal_df(spark, rows, SCORED_SCHEMA)
    )
    assert result_df.where("slope > 0").select("model_version").collect() == [
        ("barely overlapping",)
    ]
    assert result_df.where("slope IS NULL").count() == 3


def test_calibration_map_applies_to_unseen_scores(spark):
    schema = "model_version string, score double, calibrated_probability double"
    calibration_map_df = create_literal_df(
        spark, [("b", 0.2, 0.1), ("b", 0.6, 0.9), ("d", 0.5, 0.3)], schema
    )
    expected = [("a", 0.5, None), ("c", 0.9, None), ("d", 0.0, 0.3)]
    expected += [("b", 0.1, 0.1), ("b", 0.59, 0.1), ("b", 0.6, 0.9), ("b", 1.0, 0.9)]
    scores_df = create_literal_df(spark, expected, schema).select(
        "model_version", "score"
    )
    assert (
        calibration.apply_isotonic(
            scores_df, calibration_map_df, "calibrated"
        ).collect()
        == expected
    )


def test_calibrations_are_compared_on_held_out_rows(spark):
    train_rows = [("v", 0.5, label) for label in (1, 0, 0, 0)] + [
        ("v", 0.9, 1),
        ("v", 0.9, 0),
    ]
    held_out_rows = [("v", 0.5, 0), ("v", 0.9, 1)]
    dfs = (
        create_literal_df(spark, rows, SCORED_SCHEMA)
        for rows in (train_rows, held_out_rows)
    )
    calibrated_brier = (0.25**2 + 0.5**2) / 2
    expected = (2, (0.5**2 + 0.1**2) / 2, calibrated_brier, calibrated_brier)
    assert calibration.compare_calibrations(*dfs).first()[1:] == pytest.approx(expected)


def test_calibration_improves_class_weighted_scores(spark):
    result_df = evaluation.compare_score_calibrations(
        spark, get_sample_data_dir("sf0.01")
    )
    rows = result_df.where("held_out_rows > 500").collect()
    assert rows and all(
        max(r.isotonic_brier, r.logistic_brier) < r.raw_brier for r in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        approx_feature_quantiles,
        approx_active_accounts,
        monitoring.approx_latency_percentiles,
        evaluation.approx_roc_auc,
        evaluation.auc_bootstrap_interval,
        evaluation.calibrate_scores_isotonic,
        evaluation.calibrate_scores_logistic,
        evaluation.compare_score_calibrations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
