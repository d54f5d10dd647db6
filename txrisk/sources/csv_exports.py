"""Read and write directories of transaction CSV files with header rows.

Files may differ in column order and in extra columns, so each is parsed using its own header.
Files are split across tasks like any text source, and line order is recovered afterwards.

File IDs are assigned in path order, unless the path contains a ``file_id=<n>`` partition
directory. An export may consist of several part files, each with a header, under a nested
``lines_before=<k>`` partition, where ``k`` is the number of preceding data lines in the export.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.planning import evaluate_once
from txrisk.operators.csv_lines import (
    LINE_KEY,
    get_accepted_lines,
    parse_lines,
    with_layout,
)
from txrisk.operators.ordered import compute_chunk_size
from txrisk.session import broadcast_if_small, materialize

_READ_OPTIONS = {"recursiveFileLookup": "true"}
_LINE_SELECT_EXPRS = (
    "value AS line_text",
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS block",
)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under ``folder``, each with its file path and block offset."""
    return (
        spark.read.options(**_READ_OPTIONS).text(folder).selectExpr(*_LINE_SELECT_EXPRS)
    )


def stream_text(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the lines of files that land in ``folder``, with the same schema as ``read_text``."""
    reader = spark.readStream.options(**_READ_OPTIONS, **options)
    return reader.text(folder).selectExpr(*_LINE_SELECT_EXPRS)


def parse_exports(
    text: DataFrame,
    first_file_id: int = 1,
    with_label: bool = True,
    keep_text_if: Column | None = None,
) -> DataFrame:
    """Parse and number lines from ``read_text`` or a ``stream_text`` batch; see ``parse_lines``."""
    # IDs are consecutive within a block, but neither blocks nor IDs are deterministic across scans.
    # Materialize them with the few parsed fields to keep them stable without copying the raw text.
    lines = text.withColumn("id", F.monotonically_increasing_id())
    layouts = broadcast_if_small(
        with_layout(_describe_files(lines, first_file_id), with_label)
    )
    block_key = ["file_no", "block"]
    parsed = parse_lines(
        lines.join(layouts, "path"), [*block_key, "id"], with_label, keep_text_if
    )
    parsed = materialize(parsed)

    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_no").orderBy("block")
    )
    first_line = F.col("lines_before") + cumulative_lines - F.col("lines") + 1
    block_offsets = (
        parsed.groupBy(block_key)
        .agg(F.count("*").alias("lines"), F.min("id").alias("first_id"))
        .join(layouts, "file_no")
        .select(*block_key, "file_id", "first_id", first_line.alias("first_line"))
    )
    return (
        parsed.join(broadcast_if_small(block_offsets), block_key)
        .filter("(block > 0 OR id > first_id) AND line_text IS DISTINCT FROM ''")
        .selectExpr(
            "file_id", "first_line + id - first_id AS line_no", *parsed.columns[3:]
        )
    )


def scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read transactions from a file or directory, failing fast on the first malformed line."""
    error_columns = (*LINE_KEY, "reject_reason", "line_text")
    error_message = F.format_string("File %d, line %d (%s): %s", *error_columns)
    parsed = parse_exports(read_text(spark, folder))
    raise_if_rejected = F.when(
        F.isnotnull("reject_reason"), F.raise_error(error_message)
    )
    return get_accepted_lines(
        parsed.withColumn("reject_reason", evaluate_once(raise_if_rejected))
    )


def write_exports(lines: DataFrame, folder: str) -> None:
    """Rebuild the exports archived in a ``txn_csv_lines`` table and append them to ``folder``.

    A large export is split into part files, each with a header, so that no single task writes all
    of it. Lines missing from the archive are written as blank lines to preserve line numbers.
    """
    part_key = ["file_id", "lines_before"]
    lines_per_part = compute_chunk_size(lines, lines.count())
    data_lines = lines.filter("line_no > 1").withColumn(
        "lines_before", F.expr(f"(line_no - 2) DIV {lines_per_part} * {lines_per_part}")
    )
    headers = (
        data_lines.select(part_key)
        .distinct()
        .join(lines.filter("line_no = 1"), "file_id", "left")
        .withColumn("line_no", F.col("lines_before") + 1)
    )
    prev_line_no = F.lag("line_no").over(
        Window.partitionBy(part_key).orderBy("line_no")
    )
    blank_lines = F.repeat(
        F.lit("\n"), (F.col("line_no") - prev_line_no - 1).cast("int")
    )
    (
        data_lines.unionByName(headers)
        .withColumn("line_text", F.concat_ws("", blank_lines, "line_text"))
        .sortWithinPartitions(*part_key, "line_no")
        .select(*part_key, "line_text")
        .write.mode("append")
        .partitionBy(part_key)
        .text(folder)
    )


def _describe_files(lines: DataFrame, first_file_id: int) -> DataFrame:
    """Return each file's ``header``, surrogate key ``file_no``, ``file_id`` and line offset."""

    def extract_partition_value(name: str) -> Column:
        return F.regexp_extract("path", f"/{name}=(-?[0-9]+)/", 1).try_cast("bigint")

    # This unpartitioned window has one row per file, so it is no larger than the scan's file list.
    path_window = Window.orderBy("path")
    fallback_no = F.count_if(extract_partition_value("file_id").isNull()).over(
        path_window
    )
    return (
        lines.filter("block = 0")
        .groupBy("path")
        .agg(F.min_by("line_text", "id").alias("header"))
        .select(
            "*",
            F.row_number().over(path_window).alias("file_no"),
            F.coalesce(
                extract_partition_value("file_id"), fallback_no + first_file_id - 1
            ).alias("file_id"),
            F.coalesce(extract_partition_value("lines_before"), F.lit(0)).alias(
                "lines_before"
            ),
        )
    )
