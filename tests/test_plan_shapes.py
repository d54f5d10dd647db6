"""Test physical plan properties that matter at scale but do not show up in small-data results."""

import re

import pytest

from tests.support import physical_plan
from txrisk.plans import evaluation, features, monitoring
from txrisk.plans.inputs import load_labelled_scores


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"parquet \[(.*?)\]", plan)
    ]


def test_scans_prune_unused_columns(spark, sample):
    scans = get_scanned_columns(physical_plan(evaluation.log_loss(spark, sample)))
    assert scans == [{"tx_id", "model_version", "score"}, {"tx_id", "is_fraud"}]
    scans = get_scanned_columns(
        physical_plan(features.wide_window_features(spark, sample))
    )
    assert scans == [
        {"tx_id", "step", "amount", "name_orig"},
        {"step", "amount", "name_orig"},
    ]


def test_filters_are_pushed_down_to_scans(spark, sample, settings):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(evaluation.log_loss(spark, sample))
    assert "LessThanOrEqual(score,1.0)" in plan and "In(is_fraud, [0,1])" in plan


def test_duplicates_are_dropped_before_first_shuffle(spark, sample):
    plan = physical_plan(monitoring.request_counts(spark, sample))
    assert re.search(
        r"HashAggregate\(keys=\[[^]]*log_id", plan.rsplit("Exchange", 1)[1]
    )


def test_scores_are_shuffled_once_for_deduplication_and_label_join(
    spark, sample, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert physical_plan(load_labelled_scores(spark, sample)).count("Exchange") == 2


def test_wide_windows_aggregate_over_hourly_totals(spark, sample):
    plan = physical_plan(features.wide_window_features(spark, sample))
    assert re.search(r"sum\(amount_sum#\d+\) [^)]*RangeFrame", plan)
    assert not re.search(r"sum\(amount#\d+\) [^)]*RangeFrame", plan)


def test_review_queue_uses_partial_window_group_limit(spark, sample):
    plan = physical_plan(evaluation.daily_review_queue(spark, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.wide_window_features,
        features.features_for_new_transactions,
        evaluation.score_curves,
        monitoring.scrape_counter_series,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, odd, as_if_huge, query):
    plan = physical_plan(query(spark, odd))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)
