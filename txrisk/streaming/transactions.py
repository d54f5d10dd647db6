"""Streaming feature computation and scoring for raw transactions.

Both jobs store per-account state in a table rather than in keyed operator state. Keyed state would
cause skew by routing all rows for a hot account through one task in every batch, and could not
insert arbitrarily late rows in event order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import HOURS_PER_WEEK
from txrisk.jobs.accounts import account_table, account_totals, recall
from txrisk.jobs.features import feature_table, revise_features
from txrisk.models.fraud_model import FraudModel
from txrisk.operators.activity import (
    HOURLY_TOTALS_SCHEMA,
    SUMMARY_EXPRS,
    aggregate_hourly_totals,
)
from txrisk.operators.arrival import features_on_arrival
from txrisk.operators.features import (
    get_rejected_transactions,
    filter_valid_transactions,
)
from txrisk.schema import ACCOUNT_COL, FEATURE_SCHEMA, TRANSACTION_FIELDS, column_names
from txrisk.sources.keyed_table import KeyedTable, commit
from txrisk.sources.tables import append_batch, read_batches
from txrisk.streaming.runner import Stream

DECISIONS_SCHEMA = (
    f"{FEATURE_SCHEMA}, probability double, prediction int, model_version string, "
    "reject_reason string"
)
QUARANTINE_SCHEMA = (
    "tx_id bigint, step int, type string, amount double, name_orig string, is_fraud int, "
    "reject_reason string"
)


def build_feature_stream(transactions: DataFrame, output_dir: str) -> Stream:
    """Build a job that incrementally updates ``feature_table`` to match a full batch rebuild.

    The stream can start from an empty table or from the output of ``build_features``. Each
    ``tx_id`` must arrive only once. Late transactions are inserted in event order, and the
    account's later rows are recomputed. Transactions without an account or step are appended to
    ``stream_quarantine``.
    """
    table = feature_table(transactions.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            get_rejected_transactions(batch),
            f"{output_dir}/stream_quarantine",
            batch_id,
        )
        if not table.has_batch(batch_id):
            commit(*revise_features(batch, output_dir, all_new=True), batch_id=batch_id)

    return Stream(
        transactions.select("tx_id", *TRANSACTION_FIELDS), process_batch, output_dir
    )


def build_decision_stream(
    transactions: DataFrame, model: FraudModel, output_dir: str
) -> Stream:
    """Build a job that scores each transaction using only the data available when it arrived.

    Batches must arrive in ``tx_id`` order. Results are appended to ``decisions`` and never updated.
    Each batch upserts its hourly totals into ``account_hours`` for later batches. Transactions
    without an account, a step or a known type are appended to ``quarantine``.
    """
    hourly_table = _get_account_hourly_table(transactions.sparkSession, output_dir)
    accounts = account_table(transactions.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if hourly_table.has_batch(batch_id):
            return
        recent, older = recall(
            hourly_table,
            filter_valid_transactions(batch),
            SUMMARY_EXPRS.rows,
            "previous_step",
        )
        older = older.filter("step IS NOT NULL")
        history = older.unionByName(recent.select(older.columns))
        scored = model.score_features(features_on_arrival(batch, history))
        decisions = append_batch(
            scored.select(column_names(DECISIONS_SCHEMA)),
            f"{output_dir}/decisions",
            batch_id,
        )
        unscored = decisions.filter("reject_reason IS NOT NULL")
        rejected = get_rejected_transactions(batch).unionByName(
            unscored.select(column_names(QUARANTINE_SCHEMA))
        )
        append_batch(rejected, f"{output_dir}/quarantine", batch_id)

        partial_aggs = recent.select(older.columns).unionByName(
            aggregate_hourly_totals(filter_valid_transactions(batch))
        )
        hourly_totals = aggregate_hourly_totals(partial_aggs, SUMMARY_EXPRS).withColumn(
            "is_hour", F.lit(True)
        )
        all_totals = hourly_totals.unionByName(older, allowMissingColumns=True)
        previous_step = F.lag("step").over(
            Window.partitionBy(ACCOUNT_COL).orderBy("step")
        )
        upserts = (
            all_totals.withColumn("previous_step", previous_step)
            .filter("is_hour")
            .drop("is_hour")
        )
        commit(
            hourly_table.change(upserts),
            accounts.change(account_totals(all_totals)),
            batch_id=batch_id,
        )

    return Stream(
        transactions.select("tx_id", *TRANSACTION_FIELDS), process_batch, output_dir
    )


def read_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the decisions written so far by ``build_decision_stream``, with their input features."""
    return read_batches(spark, f"{output_dir}/decisions", DECISIONS_SCHEMA)


def _get_account_hourly_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of totals per account and active hour, with the previous active step."""
    schema = f"{HOURLY_TOTALS_SCHEMA}, previous_step int"
    keys = [ACCOUNT_COL, "step"]
    layout = {"partitioning": lambda _: f"step DIV {HOURS_PER_WEEK}", "ranged": "step"}
    return KeyedTable(spark, output_dir, "account_hours", schema, keys, **layout)
