"""Streaming ingestion of transaction CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.csv_lines import get_accepted_lines, get_rejected_lines
from txrisk.sources.csv_exports import parse_exports, stream_text
from txrisk.sources.tables import append_batch, read_batches
from txrisk.streaming.runner import Stream

LEDGER_SCHEMA = (
    "file_id bigint, accepted_rows bigint, rejected_rows bigint, frauds bigint, "
    "amount_total double, first_step int, last_step int"
)

# Ledger column -> (per-batch SQL aggregate, function that merges a file's partial aggregates).
_LEDGER_AGGREGATES = {
    "accepted_rows": ("count_if(reject_reason IS NULL)", F.sum),
    "rejected_rows": ("count(reject_reason)", F.sum),
    "frauds": ("count_if(is_fraud = 1)", F.sum),
    "amount_total": ("coalesce(sum(amount), 0)", F.sum),
    "first_step": ("min(step)", F.min),
    "last_step": ("max(step)", F.max),
}

# Size of the id range that each batch reserves for files with no id in their path.
_IDS_PER_BATCH = 10**9


def build_ingest_stream(
    spark: SparkSession, landing_dir: str, output_dir: str, **options: str
) -> Stream:
    """Build a job that loads each file once into ``transactions``, ``quarantine`` and ``ledger``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_exports(batch, batch_id * _IDS_PER_BATCH + 1)
        append_batch(get_accepted_lines(parsed), f"{output_dir}/transactions", batch_id)
        append_batch(get_rejected_lines(parsed), f"{output_dir}/quarantine", batch_id)
        agg_exprs = (
            F.expr(expr).alias(name) for name, (expr, _) in _LEDGER_AGGREGATES.items()
        )
        append_batch(
            parsed.groupBy("file_id").agg(*agg_exprs), f"{output_dir}/ledger", batch_id
        )

    return Stream(stream_text(spark, landing_dir, **options), process_batch, output_dir)


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one summary row per file with at least one line loaded by ``build_ingest_stream``."""
    partial_aggs = read_batches(spark, f"{output_dir}/ledger", LEDGER_SCHEMA)
    agg_exprs = (
        merge_fn(name).alias(name) for name, (_, merge_fn) in _LEDGER_AGGREGATES.items()
    )
    return partial_aggs.groupBy("file_id").agg(*agg_exprs)
