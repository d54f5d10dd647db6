"""Tests for CSV ingestion and scoring. All exports, including malformed lines, are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, run_sql
from txrisk.jobs.ingest import ingest_csv
from txrisk.jobs.scoring import score_exports
from txrisk.plans.ingest_sql import PARSED_CSV_LINES
from txrisk.sources import csv_exports
from txrisk.sources.csv_exports import (
    parse_exports,
    read_text,
    scan_transactions,
    write_exports,
)
from txrisk.sources.tables import read_table
from txrisk.streaming import csv_files

HEADER = "step,type,amount,nameOrig,isFraud"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "csv files").mkdir()
    return tmp_path / "csv files"


def test_parses_each_file_with_its_own_header(spark, folder):
    (folder / "b.csv").write_bytes(f"\ufeff{HEADER}\r\n\r\n2,DEBIT,,C2,1\r\n".encode())
    reordered_csv = 'isFraud,memo,nameOrig,amount,type,step\n0,"x,y",C1,1e2,PAYMENT,1'
    (folder / "a.csv").write_text(reordered_csv)
    (folder / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n3,DEBIT,NaN,C3,0\n".encode())
    )
    assert sorted(map(tuple, scan_transactions(spark, str(folder)).collect())) == [
        (1, 2, 1, "PAYMENT", 100.0, "C1", 0),
        (2, 3, 2, "DEBIT", None, "C2", 1),
        (3, 2, 3, "DEBIT", None, "C3", 0),
    ]


def test_preserves_line_numbers_across_file_splits(spark, folder, settings):
    lines = [
        f"{line_no},DEBIT,1.5,C{'0' * (line_no // 7)},0" for line_no in range(2, 400)
    ]
    (folder / "long.csv").write_text("\n".join([HEADER, *lines]))
    with settings({"spark.sql.files.maxPartitionBytes": 700}):
        assert read_text(spark, str(folder)).select("block").distinct().count() > 20
        actual = scan_transactions(spark, str(folder)).collect()
    assert sorted((row.line_no, row.step) for row in actual) == [
        (n, n) for n in range(2, 400)
    ]


def test_strict_scan_error_reports_invalid_line(spark, folder):
    (folder / "a.csv").write_text(f"{HEADER}\n1,DEBIT,1,C1,0\n1,DEBIT,ten,C1,0\n")
    with pytest.raises(PySparkException, match=r"line 3 \(bad_value\): 1,DEBIT,ten"):
        scan_transactions(spark, str(folder)).count()


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, folder, output):
    (folder / "a.csv").write_text(
        f"{HEADER}\n1,DEBIT,1,C1,0\n1,DEBIT\n,DEBIT,x,C1,0\n{HEADER}\n"
    )
    for _ in range(2):
        result = ingest_csv(spark, str(folder), output)
    assert result.transactions.count() == 1
    assert sorted(map(tuple, result.quarantine.collect())) == [
        (1, 3, "1,DEBIT", "field_count"),
        (1, 4, ",DEBIT,x,C1,0", "missing"),
        (1, 5, HEADER, "bad_value"),
    ]


def test_raw_text_of_valid_lines_is_not_materialized(spark, folder, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        csv_exports, "materialize", lambda df: materialized.extend(df.collect()) or df
    )
    (folder / "a.csv").write_text(f"{HEADER},memo\n1,DEBIT,1,C77,0,a long story\n")
    assert parse_exports(read_text(spark, str(folder))).count() == 1
    assert (
        "C77" in repr(materialized)
        and "story" not in repr(materialized)
        and "a.csv" not in repr(materialized)
    )


def test_scoring_ignores_labels_and_quarantines_unknown_types_with_raw_text(
    spark, sample, folder, output
):
    (folder / "a.csv").write_text(
        "nameOrig,amount,type,step\nC1,5,GIFT,1\nC1,5,DEBIT,x\n"
    )
    (folder / "b.csv").write_text(f"{HEADER}\n1,DEBIT,,C1,maybe\n")
    decisions_df, quarantine_df = score_exports(
        spark, str(folder), sample, output, "0.1.0"
    )
    assert decisions_df.select("file_id", "line_no", "model_version").collect() == [
        (2, 2, "0.1.0")
    ]
    assert sorted(quarantine_df.collect()) == [
        (1, 2, "C1,5,GIFT,1", "unknown_category"),
        (1, 3, "C1,5,DEBIT,x", "bad_value"),
    ]


def test_multipart_export_is_parsed_as_single_file(spark, odd, folder, small_pieces):
    write_exports(read_table(spark, odd, "txn_csv_lines"), str(folder))
    assert len(list(folder.glob("file_id=10/*"))) == 4
    parsed_df = parse_exports(read_text(spark, str(folder))).drop("line_text")
    assert_same_rows(parsed_df, run_sql(odd, PARSED_CSV_LINES))


def test_stream_ingests_only_new_files(spark, folder, output):
    for name in ("march.csv", "april.csv"):
        (folder / name).write_text(f"{HEADER}\n1,DEBIT,2.5,{name},1\nbroken\n")
        csv_files.build_ingest_stream(spark, str(folder), output).drain()
    transactions_df = spark.read.parquet(f"{output}/transactions").orderBy("file_id")
    assert [row.name_orig for row in transactions_df.collect()] == [
        "march.csv",
        "april.csv",
    ]
    assert (
        spark.read.parquet(f"{output}/quarantine")
        .filter("line_text = 'broken'")
        .count()
        == 2
    )
    ledger_df = csv_files.read_ledger(spark, output).drop("file_id")
    assert ledger_df.collect() == [(1, 1, 1, 2.5, 1, 1)] * 2
