"""Feature attribution using exact Shapley values for tree ensembles (path-dependent TreeSHAP).

When a feature is unknown, a split takes the mean of its children, weighted by their row counts
(Lundberg et al., 2020). Each leaf is then weighted by a product of one factor per feature on its
path: an indicator that the record follows the path if the feature is known, and otherwise the
fraction of rows that do. The Shapley values of such a product are integrals of polynomials, which
Gauss-Legendre quadrature evaluates exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.planning import constant_array
from txrisk.models.fraud_model import FraudModel
from txrisk.models.trees import Trees, to_feature_matrix, turns_left, traverse_tree
from txrisk.session import pickle_module_by_value

pickle_module_by_value(__name__)


def compute_node_weights(model: FraudModel, df: DataFrame) -> np.ndarray:
    """Count the feature rows that pass through each node. Tasks emit one count per leaf."""
    trees = model.trees

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(trees.value.is_leaf), np.int64)
        for inputs in (to_feature_matrix(batch.columns) for batch in batches):
            for root in trees.value.roots:
                np.add.at(counts, traverse_tree(trees.value, root, inputs), 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    inputs = df.select(*model.inputs()).toDF(*model.contract.feature_names())
    partial_counts = inputs.mapInArrow(count_leaf_rows, "node bigint, rows bigint")
    leaves, counts = partial_counts.groupBy("node").sum("rows").toArrow().columns
    weights = np.zeros(len(trees.value.is_leaf))
    weights[leaves.to_numpy()] = counts.to_numpy()
    is_split = ~trees.value.is_leaf
    while (
        (child_sums := weights[trees.value.children[is_split]].sum(axis=1))
        != weights[is_split]
    ).any():
        weights[is_split] = child_sums
    return weights


def explain_predictions(
    model: FraudModel, df: DataFrame, weights: np.ndarray
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``contribution`` and ``base_margin``.

    The base margin plus a row's contributions equals the sum of the row's leaf values.
    """
    trees = model.trees
    names = model.contract.feature_names()
    fractions = df.sparkSession.sparkContext.broadcast(
        _child_fractions(trees.value, weights)
    )

    @F.arrow_udf("array<double>")
    def contributions(*inputs: pa.Array) -> pa.Array:
        values, _ = shapley_values(
            trees.value, fractions.value, to_feature_matrix(inputs)
        )
        offsets = np.arange(0, values.size + 1, len(inputs), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values.T.ravel())

    _, base_margin = shapley_values(
        trees.value, fractions.value, np.empty((len(names), 0))
    )
    by_feature = F.map_from_arrays(
        constant_array(names, "string"), contributions(*model.inputs())
    )
    explained = df.select("*", F.explode(by_feature).alias("feature", "contribution"))
    return explained.withColumn("base_margin", F.lit(base_margin))


def shapley_values(
    trees: Trees, fractions: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the (features, records) contribution matrix and the base (expected) margin."""
    values, base_margin = np.zeros(inputs.shape), 0.0
    points, point_weights = np.polynomial.legendre.leggauss(len(inputs) // 2 + 1)
    quadrature = (points + 1) / 2, point_weights / 2
    # Each entry holds a node, the fraction of rows that follow its path for each feature tested so
    # far, and a per-record bitmask of the features on which the record deviates from that path.
    stack = [(root, {}, np.zeros(inputs.shape[1], np.intp)) for root in trees.roots]
    while stack:
        node, path, off_path_mask = stack.pop()
        if trees.is_leaf[node]:
            path_fractions = np.array(list(path.values()))
            base_margin += float(trees.value[node] * path_fractions.prod())
            table = trees.value[node] * _product_shapley_values(
                path_fractions, *quadrature
            )
            for feature, values_by_mask in zip(path, table):
                values[feature] += values_by_mask.take(off_path_mask)
            continue
        feature = trees.feature[node]
        bit = list(path | {feature: 1}).index(feature)
        goes_left = turns_left(trees, node, inputs[feature])
        for is_left, (child, fraction) in enumerate(
            zip(trees.children[node], fractions[node])
        ):
            child_path = path | {feature: path.get(feature, 1) * fraction}
            stack.append(
                (child, child_path, off_path_mask | (goes_left != is_left) << bit)
            )
    return values, base_margin


def _child_fractions(trees: Trees, weights: np.ndarray) -> np.ndarray:
    """Return the fraction of each node's rows sent to each child, or 0.5 if it has no rows."""
    child_weights = weights[trees.children]
    totals = child_weights.sum(axis=1, keepdims=True)
    return np.where(totals > 0, child_weights / np.maximum(totals, 1), 0.5)


def _product_shapley_values(
    path_fractions: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley value of each factor of a leaf's product, for every off-path bitmask."""
    size = len(path_fractions)
    deltas = (
        1
        - (np.arange(2**size) >> np.arange(size)[:, None] & 1)
        - path_fractions[:, None]
    )
    factors = path_fractions[:, None, None] + deltas[:, :, None] * points
    # A factor is zero only where its delta is also zero, so any nonzero divisor works there.
    product_of_others = factors.prod(axis=0) / np.where(factors > 0, factors, 1)
    return deltas * (product_of_others @ weights)
