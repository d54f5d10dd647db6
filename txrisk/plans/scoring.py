"""Queries for scoring with the stored models and evaluating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.jobs import scoring
from txrisk.models import comparison
from txrisk.models.boosting_curve import mark_early_stop, quality_by_round
from txrisk.models.learners import BoostedTrees
from txrisk.operators.features import filter_labelled
from txrisk.operators.requests import OK, OUTCOMES
from txrisk.plans.inputs import (
    CANDIDATE_VERSION,
    SERVING_VERSION,
    restore_csv_exports,
    load_history_features,
    load_scorable_history,
)
from txrisk.session import new_scratch_dir
from txrisk.sources.model_store import ModelStore
from txrisk.sources.tables import read_table, read_with_inferred_schema


def answer_score_requests(
    spark: SparkSession, data_dir: str, output: str = "", version: str = SERVING_VERSION
) -> DataFrame:
    """Score captured requests, returning a status code for each and predictions for valid ones."""
    requests = read_table(spark, data_dir, "score_requests")
    output = output or new_scratch_dir(spark, "answers")
    responses, rejected = scoring.answer_requests(
        requests, data_dir, output, version=version
    )
    ok_status, _ = OUTCOMES[OK]
    return (
        responses.withColumn("status_code", F.lit(ok_status))
        .unionByName(rejected, allowMissingColumns=True)
        .select(
            "request_id", "status_code", "predictions", "probabilities", "model_version"
        )
    )


def score_record_table(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    version: str = CANDIDATE_VERSION,
) -> DataFrame:
    """Batch-score the uploaded records, returning a score or a reject reason for each."""
    records = read_with_inferred_schema(spark, data_dir, "batch_records")
    model = ModelStore(spark, data_dir).load(version)
    scores, rejected = scoring.score_table(
        records, model, output or new_scratch_dir(spark, "bulk")
    )
    combined = scores.unionByName(rejected, allowMissingColumns=True)
    return combined.select(*scores.columns, "reject_reason")


def backfill_scores(
    spark: SparkSession, data_dir: str, output: str = "", version: str = SERVING_VERSION
) -> DataFrame:
    """Score the full raw transaction history into a table partitioned by day."""
    history = read_table(spark, data_dir, "account_txns")
    output = output or new_scratch_dir(spark, "backfill")
    scores = scoring.backfill_scores(history, data_dir, version, output)
    return scores.select(
        "tx_id", "day_no", "probability", "prediction", "reject_reason"
    )


def score_unlabelled_exports(
    spark: SparkSession, data_dir: str, output: str = "", version: str = SERVING_VERSION
) -> DataFrame:
    """Score the CSV exports, labelled or not, returning a prediction or reject reason per line."""
    folder = restore_csv_exports(spark, data_dir)
    output = output or new_scratch_dir(spark, "exports")
    decisions, rejected = scoring.score_exports(
        spark, folder, data_dir, output, version
    )
    combined = decisions.unionByName(rejected, allowMissingColumns=True)
    return combined.select(
        "file_id", "line_no", "probability", "prediction", "reject_reason"
    )


def explain_fraud_alerts(
    spark: SparkSession, data_dir: str, output: str = "", version: str = SERVING_VERSION
) -> DataFrame:
    """Return the per-feature contributions to the score of each flagged transaction."""
    model = ModelStore(spark, data_dir).load(version)
    history = read_table(spark, data_dir, "account_txns")
    contribs = scoring.explain_alerts(
        history, model, output or new_scratch_dir(spark, "reasons")
    )
    return contribs.drop("model_version")


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, AUC and log loss for each stored model on the labelled history."""
    store = ModelStore(spark, data_dir)
    models = [store.load(artifact) for artifact in store.artifacts()]
    return comparison.evaluate_models(
        models, filter_labelled(load_history_features(spark, data_dir))
    )


def shadow_compare_models(
    spark: SparkSession,
    data_dir: str,
    version: str = SERVING_VERSION,
    candidate: str = CANDIDATE_VERSION,
) -> DataFrame:
    """Compare the serving and candidate models' predictions on the uploaded records."""
    store = ModelStore(spark, data_dir)
    records = read_with_inferred_schema(spark, data_dir, "batch_records")
    return comparison.compare_shadow_model(
        store.load(version), store.load(candidate), records
    )


def late_row_decision_flips(
    spark: SparkSession, data_dir: str, version: str = SERVING_VERSION
) -> DataFrame:
    """Count, per day, the alerts that online scoring misses or raises due to late-arriving rows."""
    model = ModelStore(spark, data_dir).load(version)
    return comparison.compare_online_offline(
        model, read_table(spark, data_dir, "account_txns")
    )


def replay_boosting_rounds(
    spark: SparkSession, data_dir: str, version: str = SERVING_VERSION
) -> DataFrame:
    """Compute loss and AUC on the history per boosting round, and mark the early stopping point."""
    model = ModelStore(spark, data_dir).load(version)
    curve = quality_by_round(model, load_scorable_history(spark, data_dir, model))
    return mark_early_stop(curve.drop("row_count"), BoostedTrees.patience)


def permutation_importance(
    spark: SparkSession, data_dir: str, version: str = SERVING_VERSION
) -> DataFrame:
    """Measure the increase in a model's loss on the history when each feature is permuted."""
    model = ModelStore(spark, data_dir).load(version)
    return comparison.permutation_importance(
        model, load_scorable_history(spark, data_dir, model)
    )
