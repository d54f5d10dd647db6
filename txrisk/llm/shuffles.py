"""Helpers for materializing intermediate tables and handling skew in joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.session import (
    broadcast_if_small,
    default_settings,
    new_scratch_dir,
    shuffle_partitions,
)
from txrisk.sources.tables import write_table

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, and read it back.

    Upstream shuffle files are cleaned up immediately, so a job retains them for one step at a time.
    """
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return write_table(df, new_scratch_dir(df.sparkSession, label))


def lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``df`` to ``lookup_df`` (one row per ``join_key``), salting to handle key skew.

    Rows are salted by a content hash, and each lookup row is replicated only for the salts that
    occur with its key. ``df`` is read twice, so it should be materialized.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def split_skewed_groups(
    df: DataFrame, group_key: str, weight: Column, max_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return rows in groups with total weight up to ``max_weight``, and the skewed rows or None."""
    weights_df = df.groupBy(group_key).agg(F.sum(weight).alias("weight"))
    skewed_keys_df = broadcast_if_small(
        weights_df.filter(F.col("weight") > max_weight).select(group_key)
    )
    if skewed_keys_df.isEmpty():
        return df, None
    return df.join(skewed_keys_df, group_key, "left_anti"), df.join(
        skewed_keys_df, group_key, "left_semi"
    )
