"""Streaming metrics for the scoring service and for model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.clock import utc_date
from txrisk.operators.classification import (
    CONFUSION_CELLS,
    confusion_cell,
    filter_valid_scores,
)
from txrisk.operators.service_metrics import (
    COARSE_BOUNDS_MS,
    SERIES_LABELS,
    interval_metrics,
)
from txrisk.schema import LABEL_COL
from txrisk.session import cached, build_key_filter
from txrisk.sources.keyed_table import KeyedTable, commit, day_partitions, id_ranges
from txrisk.streaming.runner import Stream, build_upsert_stream

METRICS_SCHEMA = (
    "window_start timestamp, handler string, http_method string, status_class string, "
    "request_count bigint, request_bytes_sum bigint, response_bytes_sum bigint, "
    "timed_count bigint, duration_ms_sum double, "
) + ", ".join(f"le_{bound} bigint" for bound in COARSE_BOUNDS_MS)

_COUNT_COLUMNS = (*CONFUSION_CELLS, "unlabelled")
_CONFUSION_KEYS = ["model_version", "score_date"]
CONFUSION_SCHEMA = "model_version string, score_date date, " + ", ".join(
    f"{cell} bigint" for cell in _COUNT_COLUMNS
)
_CLASSIFIED_SCORES_SCHEMA = (
    "tx_id bigint, model_version string, score_date date, cell string"
)


def build_metrics_stream(access_log: DataFrame, output_dir: str) -> Stream:
    """Build a job that maintains the metrics table. Late rows update their interval at any age."""
    return build_upsert_stream(
        get_metrics_table(access_log.sparkSession, output_dir),
        interval_metrics(access_log),
        output_dir,
    )


def get_metrics_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return request counts, payload sizes and latency buckets per 5-minute window and series."""
    keys = ["window_start", *SERIES_LABELS]
    return KeyedTable(
        spark,
        output_dir,
        "metrics",
        METRICS_SCHEMA,
        keys,
        day_partitions("window_start"),
    )


def build_confusion_stream(
    scores: DataFrame, label_updates: DataFrame, history: DataFrame, output_dir: str
) -> Stream:
    """Build a job that maintains the confusion matrix table from score and label feed streams.

    A streaming aggregation by transaction combines the two streams in either arrival order,
    retaining one score per model version and the latest label. The label in ``history`` is used
    until the feed provides one. Counts are updated incrementally: each batch increments its
    transactions' new cells and decrements their previous ones, without recounting the rest.
    """
    spark = scores.sparkSession
    counts_table = get_confusion_table(spark, output_dir)
    keys = ["tx_id", "model_version"]
    classified_table = KeyedTable(
        spark, output_dir, "judged_scores", _CLASSIFIED_SCORES_SCHEMA, keys, id_ranges
    )

    score_struct = F.struct(
        "model_version", utc_date("scored_at").alias("score_date"), "score"
    )
    events = (
        filter_valid_scores(scores)
        .select("tx_id", score_struct.alias("score"))
        .unionByName(
            label_updates.select("tx_id", "feed_id", LABEL_COL),
            allowMissingColumns=True,
        )
    )
    transactions = events.groupBy("tx_id").agg(
        F.collect_set("score").alias("scores"),
        F.max("feed_id").alias("feed_id"),
        F.max_by(LABEL_COL, "feed_id").alias("verdict"),
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if counts_table.has_batch(batch_id):
            return
        updates = updates.filter("size(scores) > 0")
        with cached(
            _classify_scores(updates, build_key_filter(updates, "tx_id")(history))
        ) as classified_df:
            deltas = _to_count_deltas(classified_df, 1).unionByName(
                _to_count_deltas(classified_table.lookup(updates), -1)
            )
            totals = counts_table.read().unionByName(deltas).groupBy(_CONFUSION_KEYS)
            totals = totals.agg(*(F.sum(cell).alias(cell) for cell in _COUNT_COLUMNS))
            commit(
                counts_table.replacement(totals),
                classified_table.change(classified_df),
                batch_id=batch_id,
            )

    return Stream(transactions, process_batch, output_dir, "update")


def get_confusion_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """The confusion counts, and the scores without a label, per model version and UTC day."""
    return KeyedTable(spark, output_dir, "confusion", CONFUSION_SCHEMA, _CONFUSION_KEYS)


def _classify_scores(transactions: DataFrame, history: DataFrame) -> DataFrame:
    return (
        transactions.select("tx_id", "feed_id", "verdict", F.inline("scores"))
        .join(history.select("tx_id", LABEL_COL), "tx_id", "left")
        .withColumn(LABEL_COL, F.expr(f"if(feed_id IS NULL, {LABEL_COL}, verdict)"))
        .select(
            "tx_id",
            *_CONFUSION_KEYS,
            F.coalesce(confusion_cell(), F.lit("unlabelled")).alias("cell"),
        )
    )


def _to_count_deltas(classified_df: DataFrame, sign: int) -> DataFrame:
    return classified_df.selectExpr(
        *_CONFUSION_KEYS,
        *(f"if(cell = '{c}', {sign}L, 0) AS {c}" for c in _COUNT_COLUMNS),
    )
