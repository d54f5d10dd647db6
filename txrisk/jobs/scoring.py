"""Jobs that validate and score captured requests, uploaded tables and the transaction history."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.clock import HOURS_PER_DAY, day_number
from txrisk.models.explanation import explain_predictions, compute_node_weights
from txrisk.models.fraud_model import FraudModel
from txrisk.operators.activity import (
    HOURLY_TOTALS_SCHEMA,
    SUMMARY_EXPRS,
    add_summary_columns,
    aggregate_hourly_totals,
)
from txrisk.operators.contract import UNKNOWN_CATEGORY, FeatureContract
from txrisk.operators.csv_lines import LINE_KEY, get_accepted_lines, get_rejected_lines
from txrisk.operators.features import (
    MAX_WINDOW_HOURS,
    select_model_inputs,
    temporal_features,
    filter_valid_transactions,
)
from txrisk.operators.requests import (
    assemble_responses,
    deduplicate_requests,
    is_accepted,
    get_rejected_requests,
    route_requests,
)
from txrisk.schema import CATEGORY_COL, column_names
from txrisk.session import (
    cached,
    collect_at_most,
    materialize,
    repartition_across_cores,
)
from txrisk.sources import files
from txrisk.sources.csv_exports import parse_exports, read_text
from txrisk.sources.model_store import ModelStore, load_model
from txrisk.sources.tables import create_empty_df, write_table

SCORES_SCHEMA = (
    "tx_id bigint, probability double, prediction int, reject_reason string, "
    "model_version string, day_no int"
)

# Nearly three centuries. More distinct days than this indicates corrupt step values.
MAX_DAYS = 100_000


class JobResult(NamedTuple):
    """The output tables of a job that validates its input."""

    accepted: DataFrame
    rejected: DataFrame


def sort_requests(
    requests_df: DataFrame, contract: FeatureContract, output: str
) -> JobResult:
    """Write valid requests, with typed records, to ``accepted``, and the others to ``rejected``."""
    with cached(
        route_requests(deduplicate_requests(requests_df), contract)
    ) as routed_df:
        accepted_df = routed_df.filter(is_accepted()).drop("body", "detail")
        return JobResult(
            write_table(accepted_df, f"{output}/accepted"),
            write_table(get_rejected_requests(routed_df), f"{output}/rejected"),
        )


def answer_requests(
    requests_df: DataFrame,
    model_location: str,
    output: str,
    fallback_location: str | None = None,
    version: str | None = None,
) -> JobResult:
    """Write a JSON line to ``responses`` per valid request, and invalid requests to ``rejected``.

    Uses the given model version, defaulting to the deployed one.
    """
    spark = requests_df.sparkSession
    model = load_model(spark, model_location, version, fallback_location)
    scored_df = model.answer(deduplicate_requests(requests_df)).drop("records")
    with cached(
        scored_df.withColumn("body", F.when(~is_accepted(), F.col("body")))
    ) as scored_df:
        responses_df = assemble_responses(scored_df)
        path = f"{output}/responses"
        responses_df.write.json(path, mode="overwrite", ignoreNullFields=True)
        return JobResult(
            spark.read.schema(responses_df.schema).json(path),
            write_table(get_rejected_requests(scored_df), f"{output}/rejected"),
        )


def score_table(
    records_df: DataFrame,
    model: FraudModel,
    output: str,
    key_cols: Sequence[str] = ("record_id",),
    strict: bool = False,
    return_proba: bool = True,
) -> JobResult:
    """Write scores for valid rows to ``scores``, and invalid rows, unchanged, to ``quarantine``.

    Fails fast if a model input column is missing, and with ``strict`` also on any invalid row.
    """
    input_df = records_df.withColumn("_raw", F.struct(*records_df.columns))
    output_cols = [
        *key_cols,
        "prediction",
        *(["probability"] if return_proba else []),
        "model_version",
    ]
    scored_df = model.score_records(input_df, [*key_cols, "_raw"], strict).selectExpr(
        *output_cols, "reject_reason", "bad_columns", "if(accepted, null, _raw) AS _raw"
    )
    with cached(scored_df):
        if strict:
            # Force evaluation so invalid rows fail the job before previous output is overwritten.
            scored_df.count()
        rejected_df = scored_df.filter("reject_reason IS NOT NULL")
        return JobResult(
            write_table(
                scored_df.filter("reject_reason IS NULL").select(output_cols),
                f"{output}/scores",
            ),
            write_table(
                rejected_df.select(
                    "_raw.*", "model_version", "reject_reason", "bad_columns"
                ),
                f"{output}/quarantine",
            ),
        )


def score_exports(
    spark: SparkSession,
    input_dir: str,
    model_location: str,
    output: str,
    version: str | None = None,
    return_proba: bool = True,
) -> JobResult:
    """Score a folder of CSV exports into ``decisions``, and write rejected lines to ``quarantine``.

    Labels are not required. Account activity is aggregated across files, and includes lines that
    are quarantined only because their transaction type is unknown to the model.
    """
    model = load_model(spark, model_location, version)
    is_unknown_type = ~model.contract.knows(F.col(CATEGORY_COL))
    parsed_df = parse_exports(
        read_text(spark, input_dir), with_label=False, keep_text_if=is_unknown_type
    )
    features_df = temporal_features(get_accepted_lines(parsed_df), LINE_KEY).filter(
        ~is_unknown_type
    )
    output_cols = [
        *LINE_KEY,
        "prediction",
        *(["probability"] if return_proba else []),
        "model_version",
    ]
    reject_reason = F.coalesce(
        "reject_reason", F.when(is_unknown_type, UNKNOWN_CATEGORY)
    )
    rejected_df = get_rejected_lines(
        parsed_df.withColumn("reject_reason", reject_reason)
    )
    return JobResult(
        write_table(
            model.score_features(features_df).select(output_cols), f"{output}/decisions"
        ),
        write_table(rejected_df, f"{output}/quarantine"),
    )


def explain_alerts(
    transactions_df: DataFrame, model: FraudModel, output: str
) -> DataFrame:
    """Write per-feature score contributions for each flagged transaction to ``explanations``.

    Contributions are relative to a baseline of all transactions that the model can score.
    """
    features_df = temporal_features(transactions_df).filter(
        model.contract.knows(F.col(CATEGORY_COL))
    )
    features_df = repartition_across_cores(
        write_table(select_model_inputs(features_df), f"{output}/model_inputs")
    )
    flagged_df = repartition_across_cores(
        materialize(model.score_features(features_df).filter("prediction = 1"))
    )
    explanations_df = explain_predictions(
        model, flagged_df, compute_node_weights(model, features_df)
    )
    output_cols = [
        "tx_id",
        "feature",
        "contribution",
        "base_margin",
        "probability",
        "model_version",
    ]
    return write_table(explanations_df.select(output_cols), f"{output}/explanations")


def backfill_scores(
    transactions_df: DataFrame,
    model_location: str,
    version: str,
    output: str,
    first_day: int | None = None,
    last_day: int | None = None,
    redo: bool = False,
    days_per_commit: int = 31,
) -> DataFrame:
    """Backfill a range of days into ``scores``, a table partitioned by ``day_no``.

    Days already scored by this version are skipped unless ``redo`` is set, so an interrupted run
    resumes where it stopped. Only the partitions being scored are overwritten.
    """
    spark = transactions_df.sparkSession
    path = f"{output}/scores"
    model = ModelStore(spark, model_location).load(version)
    marker = f"_scored_by_{quote(version, safe='')}"
    completed_partitions = (
        set() if redo else set(files.list_subdirs_with_marker(spark, path, marker))
    )
    days = _collect_days_between(transactions_df, first_day, last_day)

    pending_days = (day for day in days if f"day_no={day}" not in completed_partitions)
    batches = list(itertools.batched(pending_days, days_per_commit))
    for batch, features_df in zip(
        batches, _iter_feature_batches(transactions_df, batches)
    ):
        scores_df = model.score_features(features_df)
        (
            scores_df.select(column_names(SCORES_SCHEMA))
            .hint("rebalance", "day_no")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(path, mode="overwrite", partitionBy="day_no")
        )
        for day in batch:
            files.touch(spark, f"{path}/day_no={day}/{marker}")

    if not files.exists(spark, path):
        return create_empty_df(spark, SCORES_SCHEMA)
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def _collect_days_between(
    transactions_df: DataFrame, first_day: int | None, last_day: int | None
) -> list[int]:
    days_df = filter_valid_transactions(transactions_df).select(
        day_number().alias("day_no")
    )
    if first_day is not None:
        days_df = days_df.filter(F.col("day_no") >= first_day)
    if last_day is not None:
        days_df = days_df.filter(F.col("day_no") <= last_day)
    return sorted(
        day for (day,) in collect_at_most(days_df.distinct(), MAX_DAYS, "days to score")
    )


def _iter_feature_batches(
    transactions_df: DataFrame, batches: Iterable[Sequence[int]]
) -> Iterator[DataFrame]:
    """Yield the features for each batch of days. Days must be in ascending order.

    Running totals of prior history are carried between batches, so each row is aggregated once.
    """
    prior_totals_df = create_empty_df(
        transactions_df.sparkSession, HOURLY_TOTALS_SCHEMA
    )
    is_unaggregated = F.lit(True)
    for days in batches:
        cutoff_step = (days[0] - 1) * HOURS_PER_DAY
        end_step = days[-1] * HOURS_PER_DAY
        increment_df = add_summary_columns(
            filter_valid_transactions(transactions_df).filter(
                is_unaggregated & (F.col("step") <= cutoff_step)
            )
        )
        combined_df = prior_totals_df.union(
            increment_df.select(prior_totals_df.columns)
        )
        prior_totals_df = materialize(
            aggregate_hourly_totals(
                combined_df, SUMMARY_EXPRS, F.lit(cutoff_step + 1 - MAX_WINDOW_HOURS)
            )
        )
        is_unaggregated = F.col("step") > cutoff_step
        batch_df = transactions_df.filter(is_unaggregated & (F.col("step") <= end_step))
        features_df = temporal_features(batch_df, earlier=prior_totals_df).withColumn(
            "day_no", day_number()
        )
        yield features_df.filter(F.col("day_no").isin(*days))
