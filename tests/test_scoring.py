import math
import random
import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.odd_tables import TRANSACTION_TYPES, generate_tree
from tests.support import assert_same_rows, mean_log_loss, collect_rows, run_sql
from txrisk.jobs import scoring
from txrisk.models.comparison import permutation_importance
from txrisk.models.fraud_model import FOREST, FraudModel
from txrisk.models.trees import to_feature_matrix, sum_leaf_values
from txrisk.operators.contract import ContractError, FeatureContract
from txrisk.plans.inputs import load_scorable_history
from txrisk.plans.scoring import score_record_table, shadow_compare_models
from txrisk.plans.scoring_sql import HISTORY_SCORES
from txrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS
from txrisk.sources.model_store import ModelNotFound, ModelStore, load_model
from txrisk.sources.tables import read_table, table_path


def evaluate_tree(tree, record):
    nodes = {node["node_no"]: node for node in tree}
    node = nodes[0]
    while node["left_no"] != -1:
        value = record[node["feature"]]
        if value is None:
            go_left = node["missing_left"]
        elif node["feature"] == "type":
            go_left = value in node["left_types"]
        else:
            go_left = value < node["threshold"]
        node = nodes[node["left_no" if go_left else "right_no"]]
    return node["leaf_value"]


@pytest.mark.parametrize(
    "depth, by_masks", [(0, True), (4, True), (6, True), (10, False)]
)
def test_tree_traversal_matches_reference_implementation(spark, depth, by_masks):
    rng = random.Random(depth)
    trees = [generate_tree(rng, tree_no, depth) for tree_no in range(12)]
    nodes = [node for tree in trees for node in tree]
    typed_nodes = pa.Table.from_pylist(
        [*nodes, nodes[0] | {"left_types": TRANSACTION_TYPES}]
    )[:-1]
    model = FraudModel(
        "1", FOREST, FeatureContract(categories=TRANSACTION_TYPES), typed_nodes
    )
    feature_values = [
        None,
        -math.inf,
        -1.0,
        0.0,
        0.5,
        2.0,
        7.0,
        999.9,
        1000.0,
        math.inf,
    ]
    records = [
        {name: rng.choice(feature_values) for name in NUMERIC_INPUTS}
        | {"type": rng.choice([*TRANSACTION_TYPES, "NEW", None])}
        for _ in range(400)
    ]
    actual_df = spark.createDataFrame(pa.Table.from_pylist(records)).select(
        model.probability()
    )

    assert (model.trees.value.masks is not None) == by_masks
    for (probability,), record in zip(actual_df.collect(), records, strict=True):
        assert probability == sum(evaluate_tree(tree, record) for tree in trees) / len(
            trees
        )


def test_model_store_isolates_versions_and_loads_latest_deployed(spark, model, output):
    store = ModelStore(spark, output)
    store.save(model, deployed_at=datetime(2025, 1, 1, tzinfo=UTC))
    for tree_count in (9, 3):
        store.save(replace(model.first_trees(tree_count), version="0.10"))
    assert store.load().nodes.equals(model.nodes)

    store.deploy("0.10")
    deployed_model = store.load()
    assert (deployed_model.version, deployed_model.tree_count) == ("0.10", 3)
    assert deployed_model.contract.feature_names() == list(MODEL_INPUTS)
    assert deployed_model.contract.vocabulary() == model.contract.vocabulary()


@pytest.mark.parametrize("writes_done, trees", [(0, 5), (1, 5), (2, 3)])
def test_model_overwrite_is_atomic_when_interrupted(
    spark, model, output, monkeypatch, writes_done, trees
):
    store = ModelStore(spark, output)
    original_write = DataFrameWriter.parquet
    completed_writes = []
    store.save(model.first_trees(5), deployed_at=datetime(2025, 1, 1, tzinfo=UTC))

    def write_until_interrupted(writer, path):
        if len(completed_writes) < writes_done:
            completed_writes.append(original_write(writer, path))
        if len(completed_writes) == writes_done:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", write_until_interrupted)
        store.save(model.first_trees(3), deployed_at=datetime.now(UTC))
    assert_same_rows(store.load().nodes, model.first_trees(trees).nodes)
    store.save(model.first_trees(2), deployed_at=datetime.now(UTC))
    assert_same_rows(store.load().nodes, model.first_trees(2).nodes)


def test_partially_written_model_is_not_served(spark, model, output, monkeypatch):
    store = ModelStore(spark, output)
    original_write = DataFrameWriter.parquet
    store.save(model, deployed_at=datetime(2025, 1, 1, tzinfo=UTC))

    def interrupt_after_writing_trees(writer, path):
        original_write(writer, path)
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", interrupt_after_writing_trees)
    with pytest.raises(InterruptedError):
        store.save(replace(model, version="2"), deployed_at=datetime.now(UTC))
    assert store.load().version == model.version
    with pytest.raises(ModelNotFound):
        store.load("2")


def test_save_rejects_path_traversal_in_model_version(spark, model, output):
    with pytest.raises(ValueError, match="model version"):
        ModelStore(spark, output).save(replace(model, version="../elsewhere"))


def test_fallback_model_is_cached_in_primary_store(spark, sample, output):
    fetched_model = load_model(spark, output, fallback=sample)
    assert (
        load_model(spark, output, fallback=f"{output}/nowhere").version
        == fetched_model.version
    )


def test_bulk_scoring_quarantines_raw_values_or_fails_if_strict(
    spark, odd, model, output
):
    records_df = read_table(spark, odd, "batch_records")
    scores_df, quarantine_df = scoring.score_table(
        records_df, model, output, return_proba=False
    )
    assert scores_df.columns == ["record_id", "prediction", "model_version"]
    assert_same_rows(
        quarantine_df.select(records_df.columns),
        records_df.join(scores_df, "record_id", "anti"),
    )

    with pytest.raises(PySparkException, match="Bad model inputs"):
        scoring.score_table(records_df, model, output, strict=True)
    with pytest.raises(ContractError, match="amount_log"):
        scoring.score_table(records_df.drop("amount_log"), model, output)
    assert scores_df.count() > 0


def test_quarantine_preserves_non_feature_columns(spark, sample, output):
    score_record_table(spark, sample, output)
    input_columns = pq.read_schema(table_path(sample, "batch_records")).names
    assert "memo" in input_columns
    assert (
        spark.read.parquet(f"{output}/quarantine").columns[: len(input_columns)]
        == input_columns
    )


def test_backfill_resumes_and_recomputes_only_requested_days(spark, odd, output):
    def run_backfill(**options):
        history_df = read_table(spark, odd, "account_txns")
        return scoring.backfill_scores(
            history_df, odd, "0.1.0", output, **options
        ).drop("model_version")

    def list_score_files():
        return set(Path(output).glob("scores/*/part-*"))

    assert {row.day_no for row in run_backfill(first_day=2, last_day=3).collect()} == {
        2,
        3,
    }
    partial_run_files = list_score_files()
    run_backfill(days_per_commit=6)
    full_run_files = list_score_files()
    assert partial_run_files < full_run_files

    assert_same_rows(
        run_backfill(first_day=2, last_day=2, redo=True), run_sql(odd, HISTORY_SCORES)
    )
    assert {path.parent.name for path in full_run_files ^ list_score_files()} == {
        "day_no=2"
    }


def test_permutation_importance_matches_numpy_permutations(
    spark, sample, model, small_pieces
):
    model = model.first_trees(3)
    history_df = load_scorable_history(spark, sample, model)
    table = history_df.select(*model.inputs(), "is_fraud").toArrow()
    inputs = to_feature_matrix(table.columns[:-1])
    labels = table["is_fraud"].to_numpy()
    rng = np.random.default_rng(0)

    def compute_loss(permuted_feature=None):
        matrix = inputs.copy()
        if permuted_feature is not None:
            rng.shuffle(matrix[MODEL_INPUTS.index(permuted_feature)])
        return mean_log_loss(
            1 / (1 + np.exp(-sum_leaf_values(model.trees.value, matrix))), labels
        )

    actual_rows = collect_rows(permutation_importance(model, history_df))
    unused_features = set(MODEL_INPUTS) - set(model.nodes["feature"].to_pylist())
    assert [row["feature"] for row in actual_rows] == list(
        MODEL_INPUTS
    ) and unused_features
    for row in actual_rows:
        losses = [compute_loss(row["feature"]) for _ in range(100)]
        assert (row["row_count"], row["baseline_loss"]) == (
            len(labels),
            pytest.approx(compute_loss()),
        )
        assert abs(row["shuffled_loss"] - np.mean(losses)) <= 4 * np.std(losses) + 1e-12
        assert row["feature"] not in unused_features or row["importance"] == 0


def test_permutation_importance_is_null_for_empty_input(spark, empty, model):
    actual_df = permutation_importance(
        model, load_scorable_history(spark, empty, model)
    )
    assert actual_df.collect() == [(name, 0, None, None, None) for name in MODEL_INPUTS]
