"""Queries that judge each model version by the scores it logged."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.training import write_report_text
from txrisk.operators import (
    calibration,
    classification,
    drift,
    ranking,
    segments,
    splits,
)
from txrisk.plans.inputs import load_labelled_scores
from txrisk.schema import LABEL_COL
from txrisk.session import materialize, new_scratch_dir
from txrisk.sources.tables import read_table, write_table

_VERSION_KEY = ["model_version"]


def classification_report(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write per-class precision, recall, F1 and support as a table and as text."""
    output = output or new_scratch_dir(spark, "report")
    report = classification.classification_report(
        load_labelled_scores(spark, data_dir), _VERSION_KEY
    )
    class_metrics = write_table(report, f"{output}/classes")
    write_report_text(class_metrics, f"{output}/text", _VERSION_KEY)
    return class_metrics


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the macro and weighted averages of the classification report."""
    report = classification.classification_report(
        load_labelled_scores(spark, data_dir), _VERSION_KEY
    )
    return classification.classification_summary(report, _VERSION_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, giving tied scores half credit."""
    return ranking.roc_auc(load_labelled_scores(spark, data_dir), _VERSION_KEY)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted binary cross-entropy, the metric used for early stopping."""
    return classification.log_loss(load_labelled_scores(spark, data_dir), _VERSION_KEY)


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return ranking.score_curves(load_labelled_scores(spark, data_dir), _VERSION_KEY)


def threshold_for_alert_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thresholds that maximise recall within false positive rates of 0.1%, 1% and 5%."""
    return ranking.thresholds_for_budgets(
        load_labelled_scores(spark, data_dir), _VERSION_KEY
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall AUC, more informative than ROC AUC when fraud is rare."""
    return ranking.average_precision(
        load_labelled_scores(spark, data_dir), _VERSION_KEY
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC in a single pass, to within 0.002."""
    return ranking.approx_roc_auc(load_labelled_scores(spark, data_dir), _VERSION_KEY)


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC with a 95% confidence interval from 200 bootstrap resamples."""
    return ranking.auc_interval(load_labelled_scores(spark, data_dir), _VERSION_KEY)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing mean scores with observed fraud rates in ten bins."""
    return calibration.calibration_bins(load_labelled_scores(spark, data_dir))


def calibrate_scores_isotonic(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Fit and save an isotonic calibration map, and return each score's fraud probability."""
    calibration_map, calibrated = calibration.fit_isotonic_calibration(
        load_labelled_scores(spark, data_dir)
    )
    write_table(
        calibration_map,
        f"{output or new_scratch_dir(spark, 'isotonic')}/calibration_map",
    )
    return calibrated


def calibrate_scores_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling on the log-odds, for data with too few frauds for isotonic calibration."""
    return calibration.fit_logistic_calibration(load_labelled_scores(spark, data_dir))


def compare_score_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare isotonic and logistic calibration on a 70/30 train/test split of the scores."""
    key_cols = ["tx_id", *_VERSION_KEY]
    scores = materialize(
        load_labelled_scores(spark, data_dir).select(*key_cols, "score", LABEL_COL)
    )
    split_df = splits.stratified_split(scores, key_cols, validation_percent=0)
    train_df = splits.part(split_df, splits.TRAIN)
    test_df = splits.part(split_df, splits.TEST)
    return calibration.compare_calibrations(train_df, test_df)


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model quality metrics by day, transaction type, and new versus returning account."""
    scores = read_table(spark, data_dir, "score_history")
    return segments.segment_quality(scores, read_table(spark, data_dir, "account_txns"))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk accounts per day for analyst review."""
    scores = read_table(spark, data_dir, "score_history")
    return segments.review_queue(scores, read_table(spark, data_dir, "account_txns"))


def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift against the preceding week. Does not require labels."""
    return drift.score_drift(read_table(spark, data_dir, "score_history"))
