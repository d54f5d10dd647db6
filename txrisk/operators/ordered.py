"""Running totals and row numbers over groups that are too large for one task.

A window function processes each group in a single task. To avoid skew, large groups are first
range-partitioned by sort key into *chunks* of similar size. Window functions run within each chunk,
and the offsets from preceding chunks come from a table with one row per chunk. Chunk boundaries
affect only load balancing, never the result.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions.planning import constant_array, evaluate_once

CHUNK_COL = "_piece"
CHUNK_ROWS_SETTING = "spark.txrisk.pieceRows"

MIN_CHUNK_ROWS = 32_768
TARGET_CHUNK_ROWS = 2_000_000
# These two limit the keys sampled and the boundaries sent to executors, regardless of input size.
MAX_CHUNKS = 65_536
KEYS_PER_CHUNK = 16


@dataclass(frozen=True)
class ChunkBoundaries:
    """The sorted keys at which a new chunk starts. Falsy if no group needed splitting."""

    schema: StructType
    keys: Sequence[tuple]

    def __bool__(self) -> bool:
        return bool(self.keys)

    def groups(self) -> list:
        """Return the distinct values of the first key column that have a chunk boundary."""
        return sorted({key[0] for key in self.keys})

    def assign(
        self, df: DataFrame, name: str = CHUNK_COL, **key_overrides: Column
    ) -> DataFrame:
        """Add each row's chunk index, which is the number of boundaries at or below its key.

        ``key_overrides`` replace key columns, to look up the chunk for a different key.
        """
        if not self:
            return df.withColumn(name, F.lit(0))
        key_cols = self.schema.names
        boundaries = (dict(zip(key_cols, key)) for key in self.keys)
        search_df = df.withColumns(
            {
                "_key": F.struct(
                    *(key_overrides.get(n, F.col(n)).alias(n) for n in key_cols)
                ),
                "_cuts": constant_array(boundaries, self.schema.simpleString()),
                "_found": F.lit(0),
            }
        )
        # Unroll the binary search to allow codegen; a loop in a lambda would be interpreted.
        for bit in reversed(range(len(self.keys).bit_length())):
            step_sql = (
                f"_found + if(get(_cuts, _found + {2**bit - 1}) <= _key, {2**bit}, 0)"
            )
            search_df = search_df.withColumn("_found", F.expr(step_sql))
        return search_df.select(*df.columns, evaluate_once(F.col("_found")).alias(name))


def preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window over all rows in the group that precede the current row."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def compute_chunk_size(
    df: DataFrame, row_count: int, requested_size: int | None = None
) -> int:
    """Return the number of rows per chunk, by default small enough to keep every core busy."""
    spark = df.sparkSession
    rows_per_task = row_count // (2 * spark.sparkContext.defaultParallelism)
    default = requested_size or min(
        max(rows_per_task, MIN_CHUNK_ROWS), TARGET_CHUNK_ROWS
    )
    return max(
        int(spark.conf.get(CHUNK_ROWS_SETTING, str(default))),
        math.ceil(row_count / MAX_CHUNKS),
    )


def find_chunk_boundaries(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    chunk_rows: int | None = None,
) -> ChunkBoundaries:
    """Find chunk boundaries for the large groups of ``df``; groups smaller than a chunk are not split.

    The group and order columns must form a nearly unique key. They are scanned twice, so ``df``
    should be stored or materialized. Boundaries depend only on the keys, not on their partitioning.
    """
    keys = df.select(*group_by, *order_by)
    row_count = keys.count()
    chunk_size = compute_chunk_size(df, row_count, chunk_rows)
    if row_count <= chunk_size:
        return ChunkBoundaries(keys.schema, [])

    stride = min(KEYS_PER_CHUNK, chunk_size)
    uniform_hash = F.xxhash64(*keys.columns) / 2.0**64 + 0.5
    sampled_keys = sorted(
        map(tuple, keys.filter(uniform_hash <= stride / chunk_size).dropna().collect())
    )
    groups = itertools.groupby(sampled_keys, key=lambda key: key[: len(group_by)])
    return ChunkBoundaries(
        keys.schema,
        [boundary for _, group in groups for boundary in list(group)[stride::stride]],
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    descending: bool = False,
    cuts: ChunkBoundaries | None = None,
) -> DataFrame:
    """Add the running total ``<column>_so_far``, including ties, and the group's ``<column>_total``.

    The group columns must not be null. The chunk boundaries ``cuts`` may come from a smaller table
    that ``df`` is derived from, with fewer group columns; by default they are computed from ``df``.
    """
    direction = F.desc if descending else F.asc
    group_window = Window.partitionBy(*group_by)
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in columns}

    def build_running_sums(
        suffix: str, partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        frame = window.rangeBetween(Window.unboundedPreceding, frame_end)
        return {f"{name}_{suffix}": F.sum(name).over(frame) for name in columns}

    cuts = find_chunk_boundaries(df, group_by, [order_by]) if cuts is None else cuts
    if not cuts:
        return df.withColumns(
            build_running_sums("so_far", group_by, order_by, 0) | totals
        )

    chunk_keys = [*group_by, CHUNK_COL]
    chunked = cuts.assign(df)
    offset_exprs = build_running_sums("carried", group_by, CHUNK_COL, -1)
    offsets = (
        chunked.groupBy(*chunk_keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(offset_exprs | totals)
        .drop(*columns)
    )
    running_totals = {
        f"{n}_so_far": F.expr(f"{n}_so_far + coalesce({n}_carried, 0)") for n in columns
    }
    local_sums = chunked.withColumns(
        build_running_sums("so_far", chunk_keys, order_by, 0)
    )
    # The window leaves the rows already partitioned and sorted for a sort-merge join.
    return (
        local_sums.join(offsets.hint("merge"), chunk_keys)
        .withColumns(running_totals)
        .drop(*offset_exprs, CHUNK_COL)
    )


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Sort the table by a unique key, in one shuffle, and add a consecutive zero-based row index."""
    boundaries = find_chunk_boundaries(df, [], order_by)
    chunked = boundaries.assign(df)
    rows_before = F.sum(F.count("*")).over(preceding_rows_window([], [CHUNK_COL]))
    offsets = chunked.groupBy(CHUNK_COL).agg(
        F.coalesce(rows_before, F.lit(0)).alias("_offset")
    )
    return (
        chunked.repartitionById(len(boundaries.keys) + 1, CHUNK_COL)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(CHUNK_COL).orderBy(*order_by)),
        )
        # Safe to broadcast: one row per chunk, so no more than about MAX_CHUNKS rows.
        .join(F.broadcast(offsets), CHUNK_COL)
        .select(*df.columns, F.expr("_offset + _place - 1").alias(name))
    )
