"""Test that bulk loads and upserts avoid unnecessary joins and shuffles."""

from tests.support import physical_plan
from txrisk.sources.keyed_table import KeyedTable, commit


def create_numbers_table(spark, output):
    return KeyedTable(spark, output, "numbers", "id bigint, value int", ["id"])


def test_read_does_not_self_join_latest_layer(spark, output):
    table = create_numbers_table(spark, output)
    table.replace(spark.range(3).selectExpr("id", "0 AS value"))
    table.upsert(
        spark.range(2, 4).selectExpr("id", "1 AS value"), deleted=spark.range(1)
    )
    assert sorted(map(tuple, table.read().collect())) == [(1, 0), (2, 1), (3, 1)]
    assert physical_plan(table.read()).count("(1 paths)") == 3


def test_write_without_rebalance_preserves_input_partitions(spark, output):
    table = create_numbers_table(spark, output)
    df = spark.range(8, numPartitions=4)
    commit(table.change(df.selectExpr("id", "1 AS value"), rebalance=False))
    assert (len(table.read().inputFiles()), table.read().count()) == (4, 8)
