"""Jobs that ingest transactions into typed tables and upsert changes from the feed."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.numbers import finite_or_null
from txrisk.operators.changes import transaction_upserts
from txrisk.operators.csv_lines import get_accepted_lines, get_rejected_lines
from txrisk.schema import TRANSACTION_FIELDS
from txrisk.sources.csv_exports import parse_exports, read_text
from txrisk.sources.keyed_table import KeyedTable, id_ranges
from txrisk.sources.tables import write_table

CURRENT_TRANSACTIONS_SCHEMA = (
    "tx_id bigint, step int, type string, amount double, name_orig string, is_fraud int, "
    "feed_id bigint, change_kind string"
)


class IngestResult(NamedTuple):
    """The output tables of a CSV ingestion job."""

    transactions: DataFrame
    quarantine: DataFrame


def ingest_csv(spark: SparkSession, input_dir: str, output: str) -> IngestResult:
    """Load a folder of CSV exports into ``transactions``, and invalid lines into ``quarantine``.

    Both tables are overwritten, so reruns are idempotent.
    """
    parsed_df = parse_exports(read_text(spark, input_dir))
    return IngestResult(
        write_table(get_accepted_lines(parsed_df), f"{output}/transactions"),
        write_table(get_rejected_lines(parsed_df), f"{output}/quarantine"),
    )


def get_transaction_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the target table of ``merge_feed``."""
    schema = CURRENT_TRANSACTIONS_SCHEMA
    return KeyedTable(spark, output, "transactions", schema, ["tx_id"], id_ranges)


def merge_feed(
    history_df: DataFrame, feed_batches: Iterable[DataFrame], output: str
) -> DataFrame:
    """Upsert feed messages into ``transactions``, seeding it from ``history_df`` on the first run.

    Each batch is one commit. Rows store the id of their source message, so upserts are idempotent
    and order-independent. To recover from an interruption, rerun the job.
    """
    table = get_transaction_table(history_df.sparkSession, output)
    if table.version() < 0:
        default_metadata = {
            "feed_id": F.lit(None).cast("bigint"),
            "change_kind": F.lit("kept"),
        }
        initial_df = history_df.select("tx_id", *TRANSACTION_FIELDS)
        table.replace(
            initial_df.withColumns(
                {"amount": finite_or_null("amount"), **default_metadata}
            )
        )
    for batch_df in feed_batches:
        table.upsert(transaction_upserts(table.lookup(batch_df), batch_df))
    return table.read()
