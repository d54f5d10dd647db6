import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.odd_tables import TRANSACTION_TYPES, generate_tree
from tests.support import run_sql
from txrisk.models.explanation import explain_predictions, compute_node_weights
from txrisk.models.fraud_model import BOOSTED, FraudModel
from txrisk.operators.contract import FeatureContract
from txrisk.plans.scoring import explain_fraud_alerts
from txrisk.plans.scoring_sql import HISTORY_SCORES
from txrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS


def next_node(node, record):
    value = record[node["feature"]]
    if value is None:
        go_left = node["missing_left"]
    else:
        is_categorical = node["feature"] == "type"
        go_left = (
            value in node["left_types"] if is_categorical else value < node["threshold"]
        )
    return node["tree_no"], node["left_no" if go_left else "right_no"]


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(3)
    node_rows = [
        node
        for n, depth in enumerate([0, 3, 6])
        for node in generate_tree(rng, n, depth)
    ]
    nodes = {(node["tree_no"], node["node_no"]): node for node in node_rows}
    roots = [key for key in nodes if key[1] == 0]
    records = [
        {
            name: rng.choice([None, -1.0, 0.5, 2.0, 7.0, 5000.0])
            for name in NUMERIC_INPUTS
        }
        | {"tx_id": tx_id, "type": rng.choice(TRANSACTION_TYPES)}
        for tx_id in range(25)
    ]
    visits = Counter()
    for record, key in itertools.product(records, roots):
        while nodes[key]["left_no"] >= 0:
            key = next_node(nodes[key], record)
            visits[key] += 1
    assert len(visits) + len(roots) < len(nodes)

    def compute_expectation(key, record, subset):
        node = nodes[key]
        if node["left_no"] < 0:
            return node["leaf_value"]
        if node["feature"] in subset:
            return compute_expectation(next_node(node, record), record, subset)
        children = [(key[0], node[side]) for side in ("left_no", "right_no")]
        weights = (
            [visits[c] for c in children] if any(map(visits.get, children)) else [1, 1]
        )
        return sum(
            w * compute_expectation(c, record, subset)
            for c, w in zip(children, weights)
        ) / sum(weights)

    contract = FeatureContract(categories=TRANSACTION_TYPES)
    model = FraudModel("1", BOOSTED, contract, pa.Table.from_pylist(node_rows))
    records_df = spark.createDataFrame(pa.Table.from_pylist(records))
    actual = explain_predictions(
        model, records_df.where("tx_id < 3"), compute_node_weights(model, records_df)
    ).collect()
    subsets = [
        frozenset(s) for n in range(12) for s in itertools.combinations(MODEL_INPUTS, n)
    ]
    margins = [
        {s: sum(compute_expectation(r, x, s) for r in roots) for s in subsets}
        for x in records[:3]
    ]
    assert len(actual) == 33
    for row in actual:
        subset_margins = margins[row.tx_id]
        expected = sum(
            (subset_margins[subset | {row.feature}] - subset_margins[subset])
            / (11 * math.comb(10, len(subset)))
            for subset in subsets
            if row.feature not in subset
        )
        assert row.contribution == pytest.approx(expected, abs=1e-12)
        assert row.base_margin == pytest.approx(subset_margins[frozenset()])


def test_contributions_reconstruct_every_alert_probability(spark, odd, output):
    explanations = explain_fraud_alerts(spark, odd, output).toPandas()
    alerts = run_sql(odd, f"FROM ({HISTORY_SCORES}) WHERE prediction = 1").to_pandas()
    assert len(explanations) == 11 * len(alerts) > 0
    margins = (
        explanations.groupby("tx_id").contribution.sum() + explanations.base_margin[0]
    )
    for alert in alerts.itertuples():
        assert 1 / (1 + math.exp(-margins[alert.tx_id])) == pytest.approx(
            alert.probability
        )
    assert spark.read.parquet(f"{output}/explanations").first().model_version == "0.1.0"


def test_empty_input_returns_no_explanations(spark, empty):
    assert explain_fraud_alerts(spark, empty).count() == 0
