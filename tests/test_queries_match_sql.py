"""Check every query with an exact result against its DuckDB reference SQL.

``test_streaming`` covers the streaming queries on the edge-case tables, including crash recovery.
"""

import pytest

from tests.support import assert_same_rows, run_sql
from txrisk.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)

REFERENCE_SQL = {
    ingest.ingest_transaction_csv: ingest_sql.PARSED_CSV_LINES,
    ingest.merge_transaction_feed: ingest_sql.MERGED_TRANSACTIONS,
    features.temporal_features: features_sql.HISTORY_FEATURES,
    features.refresh_feature_table: features_sql.REFRESHED_FEATURES,
    features.features_for_new_transactions: features_sql.NEW_TRANSACTION_FEATURES,
    features.account_state_snapshot: features_sql.ACCOUNT_STATE,
    features.features_from_account_state: features_sql.FEATURES_FROM_STATE,
    features.wide_window_features: features_sql.DAY_AND_WEEK_FEATURES,
    features.order_account_history: features_sql.ORDERED_HISTORY,
    features.compact_model_inputs: features_sql.COMPACT_INPUTS,
    features.late_row_feature_skew: features_sql.LATE_ROW_SKEW,
    profiling.transaction_quality_report: profiling_sql.QUALITY_REPORT,
    profiling.feature_profile_by_class: profiling_sql.FEATURE_PROFILE,
    profiling.feature_drift: profiling_sql.STABILITY_INDEX,
    profiling.approx_hot_accounts: profiling_sql.HOT_ACCOUNTS,
    scoring.answer_score_requests: scoring_sql.RESPONSES,
    scoring.score_record_table: scoring_sql.RECORD_SCORES,
    scoring.backfill_scores: scoring_sql.HISTORY_SCORES,
    scoring.score_unlabelled_exports: scoring_sql.EXPORT_DECISIONS,
    scoring.evaluate_stored_models: scoring_sql.MODEL_QUALITY,
    scoring.shadow_compare_models: scoring_sql.SHADOW_COMPARISON,
    scoring.late_row_decision_flips: scoring_sql.DECISION_FLIPS,
    scoring.replay_boosting_rounds: scoring_sql.BOOSTING_CURVE,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.classification_summary: evaluation_sql.CLASSIFICATION_SUMMARY,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.score_curves: evaluation_sql.SCORE_CURVES,
    evaluation.threshold_for_alert_budget: evaluation_sql.BUDGET_THRESHOLDS,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.segment_model_quality: evaluation_sql.SEGMENT_QUALITY,
    evaluation.daily_review_queue: evaluation_sql.REVIEW_QUEUE,
    evaluation.daily_score_drift: evaluation_sql.SCORE_DRIFT,
    monitoring.export_service_metrics: monitoring_sql.METRIC_SERIES,
    monitoring.request_counts: monitoring_sql.REQUEST_COUNTS,
    monitoring.payload_sizes: monitoring_sql.PAYLOAD_SIZES,
    monitoring.scrape_counter_series: monitoring_sql.SCRAPE_SERIES,
    monitoring.latency_quantiles_from_buckets: monitoring_sql.HISTOGRAM_PERCENTILES,
    monitoring.error_rate_alerts: monitoring_sql.ERROR_ALERTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_tables(spark, sample, query):
    assert_same_rows(query(spark, sample), run_sql(sample, REFERENCE_SQL[query]))
