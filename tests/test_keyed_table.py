from dataclasses import replace

import pytest

from tests.support import assert_same_rows, run_sql
from txrisk.jobs.ingest import merge_feed, get_transaction_table
from txrisk.plans.ingest_sql import MERGED_TRANSACTIONS
from txrisk.sources import files
from txrisk.sources.keyed_table import KeyedTable, commit
from txrisk.sources.tables import read_table, create_literal_df

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, output):
    return KeyedTable(
        spark, output, "values", SCHEMA, ["name"], null_keys=True, max_layers=4
    )


@pytest.fixture
def rows(spark):
    return lambda values: create_literal_df(spark, values.items(), SCHEMA)


def collect_as_dict(df):
    collected_rows = df.collect()
    assert len(collected_rows) == len(dict(collected_rows))
    return dict(collected_rows)


def interrupt(*_):
    raise InterruptedError


def test_inserts_updates_and_deletes(table, rows):
    assert collect_as_dict(table.read()) == {}
    table.replace(rows({"a": 1, "b": 2, None: 3}))
    table.upsert(rows({"c": 4, None: 5}), deleted=rows({"a": 0}))
    snapshot_df = table.read()
    table.upsert(rows({"a": 6}), deleted=rows({"c": 0}))
    assert collect_as_dict(table.read()) == {"a": 6, "b": 2, None: 5}
    assert collect_as_dict(snapshot_df) == {"b": 2, "c": 4, None: 5}


def test_upsert_is_idempotent_per_batch_id(table, rows):
    table.replace(rows({"a": 0}))
    table.upsert(rows({"a": 1}), batch_id=0)
    table.upsert(rows({"a": 2}), batch_id=0)
    assert (table.version(), collect_as_dict(table.read())) == (1, {"a": 1})


def test_interrupted_commit_is_not_visible_to_readers(table, rows, monkeypatch):
    table.replace(rows({"a": 1}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", interrupt)
        table.upsert(rows({"a": 2}), batch_id=0)
    assert collect_as_dict(table.read()) == {"a": 1}
    assert not table.has_batch(0)
    table.upsert(rows({"b": 3}))
    assert collect_as_dict(table.read()) == {"a": 1, "b": 3}


def test_tables_in_same_directory_commit_atomically(table, rows):
    other_table = replace(table, name="others")
    staged_changes = table.change(rows({"a": 1})), other_table.change(rows({"b": 2}))
    assert table.is_empty() and other_table.is_empty()
    commit(*staged_changes, batch_id=4)
    assert (collect_as_dict(table.read()), collect_as_dict(other_table.read())) == (
        {"a": 1},
        {"b": 2},
    )
    assert (
        table.version() == 0
        and other_table.has_batch(4)
        and not other_table.has_batch(5)
    )


def test_only_changed_partition_is_read_and_compacted(table, rows):
    table = replace(table, partitioning=lambda _: "length(name)", ranged="value")
    table.replace(rows({"a": 0, "quiet": 100}))
    unchanged_files = table.lookup(rows({"quiet": 0})).inputFiles()
    for value in range(3):
        table.upsert(rows({"a": value, str(value): value}), batch_id=value)

    assert collect_as_dict(table.read()) == {
        "a": 2,
        "0": 0,
        "1": 1,
        "2": 2,
        "quiet": 100,
    }
    assert table.has_batch(2) and table.version() == 3
    assert len(table.lookup(rows({"a": 0})).inputFiles()) == 1
    assert table.between(50, 200).inputFiles() == unchanged_files
    table.upsert(rows({"a": 60}))
    assert collect_as_dict(table.between(2, 60)) == {"a": 60, "2": 2}


def test_lookup_with_many_keys_uses_join(table, rows):
    table.replace(rows({str(n): n for n in range(900)}))
    table.upsert(rows({"2": -2}), deleted=rows({"4": 0}))
    lookup_rows = {str(n): n for n in range(0, 900, 2)}
    expected = {name: value for name, value in lookup_rows.items() if name != "4"} | {
        "2": -2
    }
    assert collect_as_dict(table.lookup(rows(lookup_rows))) == expected


def test_merge_feed_handles_interruption_and_out_of_order_batches(
    spark, odd, output, monkeypatch
):
    history_df = read_table(spark, odd, "account_txns")
    feed_df = read_table(spark, odd, "txn_feed")
    newer_df = feed_df.filter("feed_id >= 70")
    older_df = feed_df.filter("feed_id < 70")
    committed_df = merge_feed(history_df, [newer_df], output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", interrupt)
        merge_feed(history_df, [older_df], output)
    assert_same_rows(get_transaction_table(spark, output).read(), committed_df)
    assert_same_rows(
        merge_feed(history_df, [newer_df, older_df], output),
        run_sql(odd, MERGED_TRANSACTIONS),
    )
