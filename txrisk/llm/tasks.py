"""Helpers for running Python code in Spark tasks over size-bounded Arrow batches."""

import itertools
import typing
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from txrisk.llm.arrays import find_runs

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


class BoundedCache(dict):
    """A memoization cache for ``func`` that is cleared when full. Overlong keys are not cached."""

    def __init__(
        self, func: Callable, entries: int = 400_000, max_key_length: int = 48
    ):
        self.function = func
        self.entries = entries
        self.longest_key = max_key_length

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def make_row_udf(
    func_factory: Callable[[], Callable], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose row function is built by ``func_factory`` once per non-empty task."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(
        batches: typing.Iterator[typing.Tuple[pa.Array, ...]],
    ) -> typing.Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            arguments = batch if isinstance(batch, tuple) else (batch,)
            yield pa.array(
                list(map(func, *(a.to_pylist() for a in arguments))), arrow_type
            )

    return F.arrow_udf(apply, spark_type)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Pass each partition's Arrow batches to ``func``, which yields tuples of columns."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches):
        for columns in func(batches):
            arrays = [
                pa.array(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable, schema: str, rows_per_batch: int = 64
) -> DataFrame:
    """Pass each partition's rows to ``func``, which yields output rows."""

    def apply(batches):
        for rows in itertools.batched(func(rows_of(batches)), rows_per_batch):
            yield zip(*rows)

    return map_batches(df, apply, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``size`` bytes, keeping groups intact."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= size:
            table = pa.Table.from_batches(buffer)
            last_group_start = find_runs(table[key].to_numpy())[0][-1]
            if last_group_start:
                yield table.slice(0, last_group_start)
                buffer = table.slice(last_group_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default assumes narrow rows."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
