"""Outage alerts that are raised, revised and closed from a streaming access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.clock import interval_index
from txrisk.operators.service_metrics import RATE_SECONDS, build_alerts, interval_errors
from txrisk.schema import column_names
from txrisk.sources.keyed_table import KeyedTable, commit
from txrisk.sources.tables import append_batch, read_batches, create_literal_df
from txrisk.streaming.runner import Stream

ALERTS_SCHEMA = (
    "handler string, started_at timestamp, ended_at timestamp, request_count bigint, "
    "error_count bigint, peak_error_share double, alert_state string"
)
NOTICES_SCHEMA = f"{ALERTS_SCHEMA}, notice string"

_ALERT = ["handler", "started_at"]
_INTERVAL = ["handler", "interval_no"]
_BAD_INTERVALS_SCHEMA = (
    "handler string, interval_no bigint, requests bigint, errors bigint"
)
_CLOCK_SCHEMA = "interval_no bigint"


def alert_stream(access_log: DataFrame, output_dir: str) -> Stream:
    """Build a job that maintains ``alert_table`` and appends its changes to ``notices``.

    Streaming state retains counts for every interval, so rows may arrive arbitrarily late. Only
    the few bad intervals are persisted to a table, and alerts are recomputed from those. An alert
    closes once the log, for any handler, has advanced a full interval past the alert's end.
    """
    spark = access_log.sparkSession
    alerts = alert_table(access_log.sparkSession, output_dir)
    bad_intervals = KeyedTable(
        spark, output_dir, "bad_intervals", _BAD_INTERVALS_SCHEMA, _INTERVAL
    )
    clock = KeyedTable(spark, output_dir, "clock", _CLOCK_SCHEMA, ["interval_no"])

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if alerts.has_batch(batch_id):
            return
        max_interval = (
            updates.select("interval_no")
            .union(clock.read())
            .agg(F.max("interval_no"))
            .first()
        )
        unchanged_df = bad_intervals.read().join(updates, _INTERVAL, "anti")
        bad_df = unchanged_df.unionByName(updates.filter("is_bad").drop("is_bad"))
        is_closed = interval_index("ended_at", RATE_SECONDS) < F.lit(max_interval[0])
        current_df = build_alerts(bad_df).withColumn(
            "alert_state", F.when(is_closed, "closed").otherwise("open")
        )

        notices = append_batch(
            _diff_alerts(alerts.read(), current_df), f"{output_dir}/notices", batch_id
        )
        upserts = notices.filter("notice <> 'withdrawn'").drop("notice").distinct()
        commit(
            alerts.change(upserts, deleted=notices.filter("notice = 'withdrawn'")),
            bad_intervals.replacement(bad_df),
            clock.replacement(create_literal_df(spark, [max_interval], _CLOCK_SCHEMA)),
            batch_id=batch_id,
        )

    return Stream(interval_errors(access_log), process_batch, output_dir, "update")


def alert_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of open and closed alerts, which excludes withdrawn ones."""
    return KeyedTable(spark, output_dir, "alerts", ALERTS_SCHEMA, _ALERT)


def read_notices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alert change events: ``raised``, ``revised``, ``closed`` or ``withdrawn``."""
    return read_batches(spark, f"{output_dir}/notices", NOTICES_SCHEMA)


def _diff_alerts(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return change events per alert. One whose start changes is withdrawn and raised again."""
    details = F.struct(
        *(name for name in column_names(ALERTS_SCHEMA) if name not in _ALERT)
    )
    old, new = F.col("old"), F.col("new")
    was_closed, is_closed = (
        side["alert_state"].eqNullSafe("closed") for side in (old, new)
    )
    details_changed = old.dropFields("alert_state") != new.dropFields("alert_state")
    events = F.array(
        F.when(old.isNull(), "raised"),
        F.when(
            new.isNotNull() & (details_changed | was_closed & ~is_closed), "revised"
        ),
        F.when(is_closed & ~was_closed, "closed"),
        F.when(new.isNull(), "withdrawn"),
    )
    return (
        previous_df.select(*_ALERT, details.alias("old"))
        .join(current_df.select(*_ALERT, details.alias("new")), _ALERT, "full")
        .withColumn("last_known", F.coalesce(new, old))
        .select(
            *_ALERT, "last_known.*", F.explode(F.array_compact(events)).alias("notice")
        )
    )
