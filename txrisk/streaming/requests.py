"""Streaming jobs that process scoring requests.

Requests are delivered at least once, and duplicates may arrive arbitrarily late. The state store
therefore retains every ``request_id``; a watermark would bound the state but drop late requests.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.clock import SECONDS_PER_HOUR, interval_start
from txrisk.functions.planning import constant_array
from txrisk.models.fraud_model import FraudModel
from txrisk.operators.contract import FeatureContract
from txrisk.operators.requests import (
    build_access_log,
    assemble_responses,
    deduplicate_requests,
    is_accepted,
    get_rejected_requests,
    route_requests,
    explode_scored_records,
)
from txrisk.operators.service_metrics import (
    SCRAPE_SECONDS,
    SERIES_LABELS,
    interval_metrics,
)
from txrisk.schema import column_names
from txrisk.session import cached, force_evaluation
from txrisk.sources.keyed_table import KeyedTable, day_partitions
from txrisk.sources.model_store import ModelStore, load_model
from txrisk.sources.tables import append_batch, read_batches, union_all
from txrisk.streaming.monitoring import METRICS_SCHEMA
from txrisk.streaming.runner import Stream, build_upsert_stream

SCORED_RECORDS_SCHEMA = "request_id bigint, record_no int, prediction int, probability double, model_version string"
RESPONSES_SCHEMA = (
    "request_id bigint, model_version string, status_code int, predictions array<int>"
)
OUTCOMES_SCHEMA = "hour_start timestamp, caller string, outcome string, request_count bigint, record_count bigint"
TRAFFIC_SCHEMA = f"{METRICS_SCHEMA}, scored_records bigint, flagged_records bigint"


def build_scoring_stream(
    requests: DataFrame,
    model_dir: str,
    output_dir: str,
    fallback_dir: str | None = None,
    version: str | None = None,
) -> Stream:
    """Build a job that deduplicates and scores requests.

    Each request is appended once to ``request_log``, and to ``scored_records`` or ``rejected``.
    The log uses the access log schema, so every metrics job can read it.
    """
    model = load_model(requests.sparkSession, model_dir, version, fallback_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _score_with_latency(batch) as responses:
            append_batch(
                explode_scored_records(responses),
                f"{output_dir}/scored_records",
                batch_id,
            )
            _append_request_log(responses, output_dir, batch_id)

    return _build_response_stream(requests, model, process_batch, output_dir)


def read_scored_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records scored so far by ``build_scoring_stream``."""
    return read_batches(spark, f"{output_dir}/scored_records", SCORED_RECORDS_SCHEMA)


def build_monitored_stream(
    requests: DataFrame, model: FraudModel, output_dir: str
) -> Stream:
    """Build a job that serves and logs each request once and updates traffic metrics from the log.

    Appends to ``request_log``, and to ``responses`` or ``rejected``.
    """
    traffic = get_traffic_table(requests.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _score_with_latency(batch) as responses:
            # Skip replayed batches so the logged durations still match the committed metrics.
            if traffic.has_batch(batch_id):
                return
            append_batch(
                assemble_responses(responses), f"{output_dir}/responses", batch_id
            )
            request_log = _append_request_log(responses, output_dir, batch_id)
        deltas = interval_metrics(
            request_log, SCRAPE_SECONDS, ["scored_records", "flagged_records"]
        )
        agg_exprs = (
            F.sum(name).alias(name)
            for name in deltas.columns
            if name not in traffic.keys
        )
        grouped = traffic.lookup(deltas).unionByName(deltas).groupBy(*traffic.keys)
        traffic.upsert(grouped.agg(*agg_exprs), batch_id=batch_id)

    return _build_response_stream(requests, model, process_batch, output_dir)


def get_traffic_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return ``build_monitored_stream`` counters, sizes and latency buckets per scrape interval."""
    keys = ["window_start", *SERIES_LABELS]
    return KeyedTable(
        spark,
        output_dir,
        "traffic",
        TRAFFIC_SCHEMA,
        keys,
        day_partitions("window_start"),
    )


def build_rollover_stream(
    requests: DataFrame, model_dir: str, output_dir: str
) -> Stream:
    """Build a job that scores each request with the model that was active when it was received.

    Responses are appended to ``answers``. Deployments are refreshed every batch, so a new one needs
    no restart, and late requests still use their point-in-time model. A model stays cached while
    batches use it.
    """
    store = ModelStore(requests.sparkSession, model_dir)
    model_cache = {}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deployments = store.deployments()
        deploy_times = constant_array(
            (artifact.deployed_at for artifact in deployments), "timestamp"
        )
        deployment_col = F.size(
            F.filter(
                deploy_times, lambda deployed_at: deployed_at <= F.col("received_at")
            )
        )
        responses, used_models = [], {}
        for deployment_no in batch.agg(F.collect_set(deployment_col)).first()[0]:
            model = None
            if deployment_no:
                artifact = deployments[deployment_no - 1]
                cache_key = artifact.model_version, artifact.revision
                model = used_models[cache_key] = model_cache.get(
                    cache_key
                ) or store.load(artifact)
            responses.append(
                _build_responses(batch.filter(deployment_col == deployment_no), model)
            )
        if responses:
            append_batch(union_all(responses), f"{output_dir}/answers", batch_id)
            model_cache.clear()
            model_cache.update(used_models)

    return Stream(deduplicate_requests(requests), process_batch, output_dir)


def read_rollover_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses written so far by ``build_rollover_stream``."""
    return read_batches(spark, f"{output_dir}/answers", RESPONSES_SCHEMA)


def build_outcome_stream(
    requests: DataFrame, contract: FeatureContract, output_dir: str
) -> Stream:
    """Build a job that maintains request and record counts per hour, caller and outcome."""
    hour_start = interval_start("received_at", SECONDS_PER_HOUR).alias("hour_start")
    counts = (
        route_requests(deduplicate_requests(requests), contract)
        .groupBy(hour_start, "caller", "outcome")
        .agg(
            F.count("*").alias("request_count"),
            F.expr("coalesce(sum(record_count), 0) AS record_count"),
        )
    )
    return build_upsert_stream(
        get_outcome_table(requests.sparkSession, output_dir), counts, output_dir
    )


def get_outcome_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``build_outcome_stream``."""
    keys = ["hour_start", "caller", "outcome"]
    by_day = day_partitions("hour_start")
    return KeyedTable(
        spark, output_dir, "outcomes", OUTCOMES_SCHEMA, keys, by_day, null_keys=True
    )


def _build_response_stream(
    requests: DataFrame, model: FraudModel, process_batch, output_dir: str
) -> Stream:
    responses = model.answer(deduplicate_requests(requests)).drop("records")
    return Stream(responses, process_batch, output_dir, caches_batch=False)


@contextmanager
def _score_with_latency(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a batch to run validation and scoring, and add the elapsed time to each row."""
    with cached(batch):
        start_time = time.perf_counter()
        force_evaluation(batch)
        elapsed_ms = F.lit((time.perf_counter() - start_time) * 1000)
        latencies = {
            "duration_ms": elapsed_ms,
            "inference_ms": F.when(is_accepted(), elapsed_ms),
        }
        yield batch.withColumns(latencies)


def _append_request_log(
    responses: DataFrame, output_dir: str, batch_id: int
) -> DataFrame:
    append_batch(get_rejected_requests(responses), f"{output_dir}/rejected", batch_id)
    entries = build_access_log(
        responses, pod=responses.sparkSession.sparkContext.applicationId
    )
    return append_batch(entries, f"{output_dir}/request_log", batch_id)


def _build_responses(requests: DataFrame, model: FraudModel | None) -> DataFrame:
    if model is None:
        responses = route_requests(requests, None).selectExpr(
            "*",
            "string(null) AS model_version",
            "cast(null AS array<int>) AS predictions",
        )
    else:
        responses = model.answer(requests).withColumn(
            "model_version", F.lit(model.version)
        )
    return responses.select(column_names(RESPONSES_SCHEMA))
