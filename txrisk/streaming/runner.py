"""Helpers for reading landing directories as streams and running streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import (
    SHUFFLE_PARTITIONS,
    cached,
    default_settings,
    force_evaluation,
    shuffle_partitions,
)
from txrisk.sources.keyed_table import KeyedTable

_STATE = "spark.sql.streaming.stateStore"
# State retains every id ever seen, so store it on disk. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, landing_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of a standard table.

    ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(landing_dir)
    )


@dataclass(frozen=True)
class Stream:
    """A runnable ``foreachBatch`` streaming job, checkpointed under ``output``.

    Spark replays a micro-batch with the same batch id if the job stopped before committing it.
    ``process`` must therefore be idempotent per batch id: a replay either overwrites the first
    attempt or is skipped. By default the batch is cached and may be read multiple times. If
    ``caches_batch`` is false, ``process`` must evaluate the entire batch exactly once.
    """

    rows: DataFrame
    process: Callable[[DataFrame, int], None]
    output: str
    mode: str = "append"
    caches_batch: bool = True

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start a query that processes new input every ``interval`` until it is stopped."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all input that has arrived since the last run, and stop."""
        self._start(availableNow=True).awaitTermination()

    def _process_once(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Materialize the batch to update the state store, even if ``process`` then skips it.
            force_evaluation(batch)
            self.process(batch, batch_id)

    def _start(self, **trigger) -> StreamingQuery:
        writer = (
            self.rows.writeStream.outputMode(self.mode)
            .foreachBatch(self._process_once if self.caches_batch else self.process)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
        )
        spark = self.rows.sparkSession
        defaults = STATE_STORE_DEFAULTS | {
            SHUFFLE_PARTITIONS: shuffle_partitions(spark)
        }
        # A query copies the session config on start, so the settings can be restored afterwards.
        with default_settings(spark, defaults):
            return writer.start()


def build_upsert_stream(
    table: KeyedTable, aggregated_df: DataFrame, output_dir: str
) -> Stream:
    """Build a job that upserts the updated rows of a streaming aggregation into ``table``."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, batch_id=batch_id)

    return Stream(aggregated_df, process_batch, output_dir, "update")
