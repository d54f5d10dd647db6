import json

import pytest

from txrisk import cli
from txrisk.plans import catalog
from txrisk.plans.inputs import restore_csv_exports
from txrisk.sources.tables import table_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("switches", [[], ["--no-return-proba"]])
def test_no_return_proba_flag_omits_probability_column(spark, sample, output, switches):
    cli.main(
        ["score-table", table_path(sample, "batch_records"), sample, output, *switches]
    )
    cli.main(
        [
            "score-csv",
            restore_csv_exports(spark, sample),
            sample,
            f"{output}/csv",
            *switches,
        ]
    )
    for table in ("scores", "csv/decisions"):
        assert ("probability" in spark.read.parquet(f"{output}/{table}").columns) == (
            not switches
        )


def test_backfill_scores_only_requested_day_range(spark, sample, output):
    history_path = table_path(sample, "account_txns")
    cli.main(
        [
            "backfill",
            history_path,
            sample,
            "0.0.9",
            output,
            "--first-day",
            "4",
            "--last-day",
            "5",
        ]
    )
    assert {row.day_no for row in spark.read.parquet(f"{output}/scores").collect()} == {
        4,
        5,
    }


def test_lists_queries_and_rejects_unknown_query(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.QUERIES)
    with pytest.raises(SystemExit):
        cli.main(["query", "nothing", "nowhere"])
