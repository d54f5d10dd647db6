"""Parquet table I/O. All tables except uploads are read with an explicit schema."""

import functools
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources import files


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table in ``data_dir``, either a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at ``path`` using the schema of the standard table ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with schema inference. An explicit schema would null-fill missing columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, tables)


def append_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch to its ``batch_id`` partition and return it. Retries overwrite it."""
    return write_table(df, f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written by ``append_batch``."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")
    )
