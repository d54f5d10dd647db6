"""Queries that ingest and upsert transactions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.ingest import ingest_csv, merge_feed
from txrisk.plans.inputs import restore_csv_exports
from txrisk.session import new_scratch_dir
from txrisk.sources.tables import read_table
from txrisk.streaming.replay import CAPTURE_ORDER, instalments


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Ingest the CSV exports, returning parsed rows and quarantined rows with a reject reason."""
    result = ingest_csv(
        spark,
        restore_csv_exports(spark, data_dir),
        output or new_scratch_dir(spark, "csv"),
    )
    rejected = result.quarantine.drop("line_text")
    return result.transactions.unionByName(rejected, allowMissingColumns=True)


def merge_transaction_feed(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert the feed into the history in batches and return each transaction's current state."""
    history = read_table(spark, data_dir, "account_txns")
    feed_batches = instalments(read_table(spark, data_dir, "txn_feed"), CAPTURE_ORDER)
    return merge_feed(history, feed_batches, output or new_scratch_dir(spark, "merge"))
