"""Helpers for building test tables, querying them with DuckDB, and comparing results."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schema import TABLE_SCHEMAS
from txrisk.sources.tables import table_path


def get_sample_data_dir(size: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given standard tables to a data directory as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if os.path.exists(path := table_path(data_dir, name)):
                connection.sql(f"CREATE TABLE {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return the rows of a DataFrame, Arrow table or list as dictionaries."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and the rest exactly."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in actual_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not mismatches, f"(actual, expected) = {mismatches} in {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def pairwise_auc(scores, labels) -> float | None:
    """Compute ROC AUC over all fraud/non-fraud pairs, or return None if a class is missing."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(score_diffs) + 1) / 2) if score_diffs.size else None


def mean_log_loss(scores, labels) -> float:
    """Compute the unweighted mean cross-entropy."""
    true_class_probs = np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
    return float(-np.log(np.maximum(true_class_probs, 1e-16)).mean())


def read_text_folder(output_dir: str) -> str:
    """Concatenate the text or JSON part files in a Spark output directory."""
    return "".join(part.read_text() for part in sorted(Path(output_dir).glob("part-*")))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return _normalize_value(ours) == _normalize_value(theirs)


def _sort_key(row: dict) -> tuple:
    """Sort by exact values first, so floating-point rounding cannot misalign rows."""
    values = [
        _normalize_value(row[name]) for name in sorted(row) if row[name] is not None
    ]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [value for value in values if isinstance(value, float)]
