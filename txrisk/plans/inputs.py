"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.fraud_model import FraudModel
from txrisk.operators.classification import join_scores_with_labels
from txrisk.operators.contract import FeatureContract
from txrisk.operators.features import filter_labelled, temporal_features
from txrisk.schema import CATEGORY_COL
from txrisk.session import new_scratch_dir
from txrisk.sources.csv_exports import write_exports
from txrisk.sources.model_store import ModelStore
from txrisk.sources.tables import read_table

# Stored model versions that the queries use by default.
SERVING_VERSION = "0.1.0"
CANDIDATE_VERSION = "0.2.0"


def load_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the full transaction history."""
    return temporal_features(read_table(spark, data_dir, "account_txns"))


def load_scorable_history(
    spark: SparkSession, data_dir: str, model: FraudModel
) -> DataFrame:
    """Return the labelled historical feature rows whose transaction type the model supports."""
    return filter_labelled(load_history_features(spark, data_dir)).filter(
        model.contract.knows(F.col(CATEGORY_COL))
    )


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated scores of labelled transactions, joined to their labels."""
    scores = read_table(spark, data_dir, "score_history")
    return join_scores_with_labels(scores, read_table(spark, data_dir, "account_txns"))


def load_contract(spark: SparkSession, data_dir: str, version: str) -> FeatureContract:
    """Load the feature contract of a stored model version."""
    return ModelStore(spark, data_dir).artifact(version).contract()


def restore_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV exports to a new scratch directory and return its path."""
    export_dir = new_scratch_dir(spark, "csv-exports")
    write_exports(read_table(spark, data_dir, "txn_csv_lines"), export_dir)
    return export_dir
