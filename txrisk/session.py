"""Spark session setup and helpers to safely persist, broadcast and collect intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20
BROADCAST_BYTES_SETTING = "spark.txrisk.broadcastBytes"
MAX_IN_LIST_KEYS = 256
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. The master and cluster size come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("txrisk")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution (AQE) cannot coalesce.

    Uses the session config. If that is unset in local mode, uses one per core, not Spark's 200.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="txrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/txrisk/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for a small materialized table with costly rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, estimate its size, and add a broadcast hint if it is small.

    Without a hint, Spark shuffles the other side before this side's size is known. A side larger
    than ``BROADCAST_BYTES`` uses a sort-merge join, where AQE can split skewed partitions.
    """
    join_side = materialize(df)
    size_bytes = (
        join_side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    return join_side.hint("broadcast" if size_bytes <= max_bytes else "merge")


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose ``key`` is in ``keys_df`` that supports predicate pushdown.

    Small key sets use an IN list. Larger ones use a min/max range filter followed by a semi join.
    """
    distinct_keys = keys_df.select(key).distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return lambda df: df.filter(F.col(key).isin(key_values))
    distinct_keys = broadcast_if_small(distinct_keys)
    min_key, max_key = distinct_keys.agg(F.min(key), F.max(key)).first()

    def filter_by_semi_join(df: DataFrame) -> DataFrame:
        in_range = df.filter(F.col(key).between(min_key, max_key))
        return in_range.join(distinct_keys, key, "semi").select(df.columns)

    return filter_by_semi_join


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if they exceed ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the actions inside the block. Lost partitions are recomputed."""
    spark = df.sparkSession
    with default_settings(spark, {SHUFFLE_PARTITIONS: shuffle_partitions(spark)}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def force_evaluation(df: DataFrame) -> None:
    """Compute every row and column of ``df`` for the side effect, such as populating its cache."""
    df.write.format("noop").mode("overwrite").save()


def run_in_parallel[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 6,
) -> list[R]:
    """Apply ``func`` to each item in a thread pool to run independent Spark jobs concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
