"""Upserts on partitioned Parquet, with cost proportional to the change rather than table size."""

import bisect
import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import column_names
from txrisk.session import build_key_filter, shuffle_partitions
from txrisk.sources import files
from txrisk.sources.tables import create_empty_df

PARTITION_ROWS = 8_000_000
PARTITION_ROWS_SETTING = "spark.txrisk.partitionRows"
# Partition ids are taken modulo this value, which bounds the size of a commit record.
MAX_PARTITIONS = 65_536


def id_ranges(rows: DataFrame) -> str:
    """Return a SQL expression that range-partitions by ``tx_id``.

    Each range holds about ``PARTITION_ROWS`` rows, assuming the same id density as in ``rows``.
    """
    target_rows = int(
        rows.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(PARTITION_ROWS))
    )
    spacing = (
        rows.selectExpr("(double(max(tx_id)) - min(tx_id) + 1) / count(*)").first()[0]
        or 1
    )
    return f"shiftright(tx_id, {min(62, math.ceil(math.log2(max(1, spacing * target_rows))))})"


def hash_buckets(column: str) -> Callable[[DataFrame], str]:
    """Return a partitioner that hashes ``column`` into one bucket per shuffle partition."""
    return (
        lambda rows: f"pmod(xxhash64({column}), {shuffle_partitions(rows.sparkSession)})"
    )


def day_partitions(timestamp_col: str) -> Callable[[DataFrame], str]:
    """Return a partitioner that groups rows by the UTC day of ``timestamp_col``."""
    return lambda _: f"unix_seconds({timestamp_col}) DIV 86400"


class StagedWrite(NamedTuple):
    """An uncommitted write to ``table``, with the ``state`` the table will have after commit."""

    table: "KeyedTable"
    state: dict


def commit(*staged_writes: StagedWrite, batch_id: int | None = None) -> None:
    """Atomically commit staged writes to tables in the same directory."""
    first_table = staged_writes[0].table
    version = first_table.version()
    metadata = {} if batch_id is None else {"batch_id": batch_id}
    states = first_table._states(version) | {
        table.name: state | metadata for table, state in staged_writes
    }
    files.publish(
        first_table.spark, first_table._record(version + 1), json.dumps(states)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored in a single-writer directory.

    Each partition is a list of *layers*: directories whose rows override those of earlier layers.
    A write appends a layer to each affected partition and compacts partitions that reach
    ``max_layers``. A versioned commit record in ``_commits`` lists the layers, so an interrupted
    write leaves the previous version readable.

    ``partitioning`` receives the table's initial rows and returns an integer SQL expression over
    the keys, which is reused for later writes. Files are sorted by ``cluster_by``, defaulting to
    the keys. Min/max statistics for the integer column ``ranged`` are recorded per partition. Set
    ``null_keys`` if a key column is nullable.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    keys: Sequence[str]
    partitioning: Callable[[DataFrame], str] = lambda _: "0"
    cluster_by: Sequence[str] = ()
    ranged: str | None = None
    null_keys: bool = False
    max_layers: int = 8

    def version(self) -> int:
        """Return the directory's latest commit version, or -1 if there are no commits.

        Uses exponential search to avoid listing the commit log.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record(version))

        upper = 0
        while not is_missing(upper):
            upper = 2 * upper + 1
        return (
            bisect.bisect_left(range(upper), True, lo=(upper + 1) // 2, key=is_missing)
            - 1
        )

    def is_empty(self) -> bool:
        """Return whether nothing has been written since the table was created or cleared."""
        return not self._state()["parts"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed to the table."""
        return self._state().get("batch_id", -1) >= batch_id

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        return self._read(self._state()["parts"])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on the first key column, reading only its partitions."""
        state = self._state()
        if not state["parts"]:
            return self._read({})
        part_ids = set(
            map(str, keys_df.agg(F.collect_set(F.expr(state["part"]))).first()[0])
        )
        parts = {
            part_id: part
            for part_id, part in state["parts"].items()
            if part_id in part_ids
        }
        return self._read(parts, build_key_filter(keys_df, self.keys[0]))

    def between(self, low: int, high: int) -> DataFrame:
        """Return rows with ``ranged`` in [low, high], pruning partitions by min/max statistics."""
        parts = self._state()["parts"].items()
        overlapping = {
            n: part for n, part in parts if part["low"] <= high and low <= part["high"]
        }
        return self._read(overlapping).filter(F.col(self.ranged).between(low, high))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and commit."""
        commit(self.replacement(rows))

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows``, delete the keys in ``deleted`` and commit. Skips replayed batches."""
        if batch_id is None or not self.has_batch(batch_id):
            commit(self.change(rows, deleted), batch_id=batch_id)

    def cleared(self) -> StagedWrite:
        """Stage the deletion of all rows."""
        return StagedWrite(self, self._state() | {"parts": {}})

    def replacement(
        self, rows: DataFrame, keys_df: DataFrame | None = None
    ) -> StagedWrite:
        """Stage an overwrite with ``rows``. ``keys_df`` is an optional cheaper source of keys."""
        return self._stage(
            self.cleared().state, rows, rows if keys_df is None else keys_df
        )

    def change(
        self, rows: DataFrame, deleted: DataFrame | None = None, rebalance: bool = True
    ) -> StagedWrite:
        """Stage upserts for ``rows`` and deletes for ``deleted``. Their keys must not overlap.

        Disabling ``rebalance`` skips the shuffle: each task writes a file per partition it touches.
        """
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("deleted"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        return self._stage(self._state(), rows, rows, rebalance)

    def _stage(
        self, state: dict, rows: DataFrame, keys_df: DataFrame, rebalance: bool = True
    ) -> StagedWrite:
        if not (parts := state["parts"]):
            state["part"] = f"int(pmod({self.partitioning(keys_df)}, {MAX_PARTITIONS}))"
        for part_id, new_part in self._write(rows, state["part"], rebalance).items():
            part = parts.setdefault(part_id, new_part | {"layers": []})
            part["layers"] += new_part["layers"]
            part["low"] = min(part["low"], new_part["low"])
            part["high"] = max(part["high"], new_part["high"])
        if to_compact := {
            n: part
            for n, part in parts.items()
            if len(part["layers"]) >= self.max_layers
        }:
            retained = {
                part_id: part
                for part_id, part in parts.items()
                if part_id not in to_compact
            }
            state["parts"] = retained | self._write(
                self._read(to_compact), state["part"]
            )
        return StagedWrite(self, state)

    def _write(
        self, rows: DataFrame, part_expr: str, rebalance: bool = True
    ) -> dict[str, dict]:
        """Write a new layer and return the metadata for each of its partitions."""
        version = self.version() + 1
        layer = f"{version}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/{self.name}/{layer}"
        rows = rows.withColumns(
            {"version": F.lit(version).cast("long"), "part": F.expr(part_expr)}
        )
        sort_cols = self.cluster_by or self.keys
        output_df = rows.hint("rebalance", "part") if rebalance else rows
        output_df.sortWithinPartitions("part", *sort_cols).write.partitionBy(
            "part"
        ).parquet(path)

        ranges = [
            (name.removeprefix("part="), 0, 0)
            for name in files.list_names(self.spark, path)
        ]
        if self.ranged:
            # A partition that contains only tombstones gets an empty range.
            low = F.coalesce(F.min(self.ranged), F.lit(2**62))
            high = F.coalesce(F.max(self.ranged), F.lit(-(2**62)))
            written_df = self.spark.read.schema(rows.schema).parquet(path)
            ranges = written_df.groupBy("part").agg(low, high).collect()
        return {
            str(n): {"layers": [layer], "low": low, "high": high}
            for n, low, high in ranges
        }

    def _read(
        self, parts: dict[str, dict], row_filter: Callable = lambda rows: rows
    ) -> DataFrame:
        def read_layers(layers: Iterable[tuple[str, str]]) -> DataFrame:
            schema = f"{self.schema}, deleted boolean, version bigint"
            if paths := [
                f"{self.folder}/{self.name}/{layer}/part={n}" for n, layer in layers
            ]:
                return row_filter(self.spark.read.schema(schema).parquet(*paths))
            return create_empty_df(self.spark, schema)

        to_merge = {
            n: part["layers"] for n, part in parts.items() if len(part["layers"]) > 1
        }
        # Rows in a partition's latest layer cannot be superseded, so they skip the anti join.
        rows = read_layers((n, part["layers"][-1]) for n, part in parts.items())
        if to_merge:
            old = read_layers(
                (n, layer) for n in to_merge for layer in to_merge[n][:-1]
            ).alias("old")
            new = read_layers(
                (n, layer) for n in to_merge for layer in to_merge[n][1:]
            ).alias("new")
            eq_op = "<=>" if self.null_keys else "="
            key_condition = " AND ".join(
                f"old.{key} {eq_op} new.{key}" for key in self.keys
            )
            is_superseded = F.expr(f"{key_condition} AND old.version < new.version")
            rows = rows.union(old.join(new, is_superseded, "anti"))
        return rows.filter("deleted IS NULL").select(column_names(self.schema))

    def _state(self) -> dict:
        return self._states(self.version()).get(self.name, {"parts": {}})

    def _states(self, version: int) -> dict[str, dict]:
        return (
            {}
            if version < 0
            else json.loads(files.read_text(self.spark, self._record(version)))
        )

    def _record(self, version: int) -> str:
        return f"{self.folder}/_commits/{version}.json"
