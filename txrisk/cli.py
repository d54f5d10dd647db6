"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import get_args

from pyspark.sql import SparkSession

from txrisk.jobs import features, ingest, promotion, scoring, training
from txrisk.models.fraud_model import BOOSTED
from txrisk.operators.service_metrics import metric_series
from txrisk.plans import catalog
from txrisk.session import build_session
from txrisk.sources.csv_exports import scan_transactions
from txrisk.sources.model_store import ModelStore, load_model
from txrisk.sources.tables import read_with_schema, write_table
from txrisk.streaming import (
    alerts,
    csv_files,
    monitoring,
    requests,
    retraining,
    transactions,
)
from txrisk.streaming.runner import Stream, read_stream


def ingest_csv(spark: SparkSession, csv_folder: str, output: str) -> None:
    """Load CSV exports into a typed table, and quarantine invalid lines."""
    ingest.ingest_csv(spark, csv_folder, output)


def check_csv(spark: SparkSession, csv_folder: str) -> None:
    """Count the transactions in CSV exports, failing on the first malformed line."""
    print(scan_transactions(spark, csv_folder).count())


def merge_feed(spark: SparkSession, history: str, feed: str, output: str) -> None:
    """Upsert feed messages into the transaction table."""
    feed_df = read_with_schema(spark, feed, "txn_feed")
    ingest.merge_feed(
        read_with_schema(spark, history, "account_txns"), [feed_df], output
    )


def build_features(spark: SparkSession, history: str, output: str) -> None:
    """Build the feature table from a transaction history."""
    features.build_features(read_with_schema(spark, history, "account_txns"), output)


def refresh_features(spark: SparkSession, feed: str, output: str) -> None:
    """Update a feature table from feed messages."""
    features.refresh_features(read_with_schema(spark, feed, "txn_feed"), output)


def train(
    spark: SparkSession,
    csv_folder: str,
    models: str,
    learner: str = BOOSTED,
    version: str = training.FIRST_VERSION,
) -> None:
    """Train a model ('boosted' or 'forest') on CSV exports, then evaluate and deploy it."""
    training.train_from_csv(spark, csv_folder, models, learner, version)


def retrain(
    spark: SparkSession, history: str, feed: str, models: str, version: str, output: str
) -> None:
    """Train a challenger on the corrected history, and promote it if it is better."""
    tables = read_with_schema(spark, history, "account_txns"), read_with_schema(
        spark, feed, "txn_feed"
    )
    promotion.retrain_and_promote(*tables, models, version, output).show()


def describe_model(
    spark: SparkSession, models: str, version: str | None = None
) -> None:
    """Check that a model loads, and print its version and the inputs it expects."""
    store = ModelStore(spark, models)
    artifact = store.artifact(version)
    description = asdict(artifact) | {"trees": store.load(artifact).tree_count}
    print(json.dumps(description, indent=2, default=str))


def score_requests(
    spark: SparkSession,
    captured: str,
    models: str,
    output: str,
    fallback: str | None = None,
    version: str | None = None,
) -> None:
    """Score a table of captured JSON requests."""
    requests_df = read_with_schema(spark, captured, "score_requests")
    scoring.answer_requests(requests_df, models, output, fallback, version)


def score_table(
    spark: SparkSession,
    records: str,
    models: str,
    output: str,
    key: str = "record_id",
    version: str | None = None,
    strict: bool = False,
    return_proba: bool = True,
) -> None:
    """Score a table containing the model's inputs as typed or string columns."""
    model = load_model(spark, models, version)
    records_df = spark.read.parquet(records)
    scoring.score_table(records_df, model, output, key.split(","), strict, return_proba)


def score_csv(
    spark: SparkSession,
    csv_folder: str,
    models: str,
    output: str,
    version: str | None = None,
    return_proba: bool = True,
) -> None:
    """Score CSV exports of raw transactions, with or without labels."""
    scoring.score_exports(spark, csv_folder, models, output, version, return_proba)


def explain(
    spark: SparkSession,
    history: str,
    models: str,
    output: str,
    version: str | None = None,
) -> None:
    """Compute per-feature contributions to the score of each flagged transaction."""
    model = load_model(spark, models, version)
    scoring.explain_alerts(
        read_with_schema(spark, history, "account_txns"), model, output
    )


def backfill(
    spark: SparkSession,
    history: str,
    models: str,
    version: str,
    output: str,
    first_day: int | None = None,
    last_day: int | None = None,
    redo: bool = False,
) -> None:
    """Backfill transaction scores by day, resuming where a previous run stopped."""
    history_df = read_with_schema(spark, history, "account_txns")
    scoring.backfill_scores(
        history_df, models, version, output, first_day, last_day, redo
    )


def export_metrics(spark: SparkSession, log: str, output: str) -> None:
    """Aggregate the access log into counters, size summaries and latency histograms."""
    write_table(
        metric_series(read_with_schema(spark, log, "request_log")), f"{output}/metrics"
    )


def stream_csv(
    spark: SparkSession, landing: str, output: str, once: bool = False
) -> None:
    """Load CSV exports as they land in a folder."""
    _run_stream(csv_files.build_ingest_stream(spark, landing, output), once)


def stream_features(
    spark: SparkSession, landing: str, output: str, once: bool = False
) -> None:
    """Update a feature table as transactions land in a folder."""
    _run_stream(
        transactions.build_feature_stream(
            read_stream(spark, landing, "account_txns"), output
        ),
        once,
    )


def stream_decisions(
    spark: SparkSession, landing: str, models: str, output: str, once: bool = False
) -> None:
    """Score raw transactions as they land in a folder."""
    stream_df = read_stream(spark, landing, "account_txns")
    _run_stream(
        transactions.build_decision_stream(
            stream_df, load_model(spark, models), output
        ),
        once,
    )


def stream_requests(
    spark: SparkSession,
    landing: str,
    models: str,
    output: str,
    fallback: str | None = None,
    once: bool = False,
) -> None:
    """Score requests as they land in a folder."""
    stream_df = read_stream(spark, landing, "score_requests")
    _run_stream(
        requests.build_scoring_stream(stream_df, models, output, fallback), once
    )


def stream_metrics(
    spark: SparkSession, landing: str, output: str, once: bool = False
) -> None:
    """Update service metrics as access logs land in a folder."""
    _run_stream(
        monitoring.build_metrics_stream(
            read_stream(spark, landing, "request_log"), output
        ),
        once,
    )


def stream_alerts(
    spark: SparkSession, landing: str, output: str, once: bool = False
) -> None:
    """Open, update and close outage alerts as access logs land in a folder."""
    _run_stream(
        alerts.alert_stream(read_stream(spark, landing, "request_log"), output), once
    )


def stream_monitored(
    spark: SparkSession, landing: str, models: str, output: str, once: bool = False
) -> None:
    """Score requests as they land in a folder, and record traffic metrics."""
    stream_df = read_stream(spark, landing, "score_requests")
    _run_stream(
        requests.build_monitored_stream(stream_df, load_model(spark, models), output),
        once,
    )


def stream_retraining(
    spark: SparkSession,
    landing: str,
    models: str,
    output: str,
    retrain_every: str = "1 hour",
) -> None:
    """Score the feed as it lands in a folder, while periodically retraining on its labels."""
    feed_df = read_stream(spark, landing, "txn_feed")
    retraining.feed_scoring_stream(feed_df, models, output).start()
    retraining.retraining_stream(feed_df, models, output).start(retrain_every)
    spark.streams.awaitAnyTermination()


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a data folder; show its result, or write it under --output."""
    query_fn = catalog.QUERIES[name]
    if output is None:
        query_fn(spark, data).show()
        return
    output_kwargs = (
        {"output": output} if "output" in inspect.signature(query_fn).parameters else {}
    )
    write_table(query_fn(spark, data, **output_kwargs), f"{output}/result")


COMMANDS = (
    ingest_csv,
    check_csv,
    merge_feed,
    build_features,
    refresh_features,
    train,
    retrain,
    describe_model,
    score_requests,
    score_table,
    score_csv,
    explain,
    backfill,
    export_metrics,
    stream_csv,
    stream_features,
    stream_decisions,
    stream_requests,
    stream_metrics,
    stream_alerts,
    stream_monitored,
    stream_retraining,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "txrisk", description="Transaction risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name, help_text = command.__name__.replace("_", "-"), command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name}: {catalog.get_query_summary(name)}" for name in catalog.QUERIES
            )
        )
        return
    if command is query and arguments["name"] not in catalog.QUERIES:
        parser.error(f"no query is called '{arguments['name']}'; see 'txrisk list'")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    command(build_session(), **arguments)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a command's required parameters as positional arguments, and the rest as options."""
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            flag_action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=flag_action, default=parameter.default)
        else:
            arg_type = int if int in get_args(parameter.annotation) else str
            parser.add_argument(option, type=arg_type, default=parameter.default)


def _run_stream(stream: Stream, once: bool) -> None:
    if once:
        stream.drain()
    else:
        stream.start().awaitTermination()
