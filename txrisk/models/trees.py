"""Vectorized tree ensemble inference. This is the only part of scoring that runs in Python.

A model with thousands of nodes is too large for JVM code generation, and a join would shuffle every
record once per tree and level. Tasks therefore evaluate the model on Arrow batches with NumPy.
"""

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.schema import CATEGORY_COL
from txrisk.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Arrays indexed by node. A stdlib type, so that executors can unpickle it as a broadcast value.
Trees = SimpleNamespace

_MAX_MASKS = 2_000_000
_MAX_BLOCK_CELLS = 1 << 15


def compile_trees(
    nodes: pa.Table, features: Sequence[str], vocabulary: Sequence[str]
) -> Trees:
    """Convert one model's ``model_nodes`` rows to the arrays used by ``iter_leaf_values``."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])

    def get_column(name: str) -> np.ndarray:
        return nodes[name].to_numpy()

    _, roots, tree_idx = np.unique(
        get_column("tree_no"), return_index=True, return_inverse=True
    )
    is_leaf = get_column("left_no") < 0
    keys = (tree_idx << 32) + get_column("node_no")

    def get_child_indices(name: str) -> np.ndarray:
        return np.searchsorted(
            keys, np.where(is_leaf, keys, (tree_idx << 32) + get_column(name))
        )

    # One row per categorical split, after a placeholder row. The last column is the unknown type.
    is_categorical = pc.equal(nodes["feature"], CATEGORY_COL).to_numpy() & ~is_leaf
    type_rule = np.cumsum(is_categorical) * is_categorical
    left_types = nodes["left_types"].filter(is_categorical).combine_chunks()
    codes = pc.index_in(left_types.flatten(), pa.array(vocabulary, pa.string()))
    rules = left_types.value_parent_indices().filter(codes.is_valid())
    type_goes_left = np.zeros((len(left_types) + 1, len(vocabulary) + 1), bool)
    type_goes_left[rules.to_numpy() + 1, codes.drop_null().to_numpy()] = True

    feature = pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
    if (feature[~is_leaf] < 0).any():
        raise ValueError(f"The trees test an input that is not among {list(features)}")
    trees = Trees(
        roots=roots,
        is_leaf=is_leaf,
        feature=feature.astype(np.int16),
        threshold=get_column("threshold"),
        type_rule=type_rule.astype(np.int32),
        type_goes_left=type_goes_left,
        missing_left=get_column("missing_left"),
        children=np.column_stack(
            [get_child_indices("right_no"), get_child_indices("left_no")]
        ).astype(np.int32),
        value=get_column("leaf_value"),
    )
    trees.masks = _build_leaf_masks(trees, tree_idx)
    return trees


def to_feature_matrix(inputs: Sequence[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a (features, records) matrix. Missing values become NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in inputs])


def round_to_thresholds(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    """Round numeric features down to the nearest split threshold, preserving leaf assignments."""
    rounded = inputs.copy()
    for feature, x in enumerate(inputs):
        splits = (trees.feature == feature) & ~trees.is_leaf
        if not trees.type_rule[splits].any():
            edges = np.unique(np.r_[-np.inf, trees.threshold[splits]])
            lower_edges = edges[np.searchsorted(edges, x, side="right") - 1]
            rounded[feature] = np.where(np.isnan(x), np.nan, lower_edges)
    return rounded


def iter_leaf_values(trees: Trees, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each record's leaf value in each tree, as consecutive (records, trees) blocks."""
    if trees.masks is None:
        yield np.column_stack(
            [trees.value[traverse_tree(trees, root, inputs)] for root in trees.roots]
        )
        return

    tables = []
    for feature, edges, table in trees.masks.by_feature:
        x = inputs[feature]
        tables.append(
            (table, np.where(np.isnan(x), -1, np.searchsorted(edges, x, side="right")))
        )
    block_size = max(1, _MAX_BLOCK_CELLS // len(trees.roots))
    for start in range(0, inputs.shape[1], block_size):
        reachable = np.tile(
            trees.masks.all_leaves, (min(block_size, inputs.shape[1] - start), 1)
        )
        for table, bins in tables:
            reachable &= table.take(
                bins[start : start + block_size], axis=0, mode="wrap"
            )
        leaves = trees.masks.first_leaf + np.bitwise_count(reachable - 1)
        yield trees.masks.values.take(leaves, mode="wrap")


def sum_leaf_values(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    """Sum each record's leaf values across all trees."""
    return np.concatenate(
        [[], *(block.sum(axis=1) for block in iter_leaf_values(trees, inputs))]
    )


def turns_left(trees: Trees, node: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return whether the split at ``node`` sends feature value ``x`` to its left child."""
    rule = trees.type_rule[node]
    is_missing = np.isnan(x)
    category_left = trees.type_goes_left[
        rule, np.where((rule > 0) & ~is_missing, x, 0).astype(np.intp)
    ]
    goes_left = np.where(rule > 0, category_left, x < trees.threshold[node])
    return np.where(is_missing, trees.missing_left[node], goes_left)


def traverse_tree(trees: Trees, root: int, inputs: np.ndarray) -> np.ndarray:
    """Return each record's leaf in one tree, advancing all records one level at a time."""
    num_records = inputs.shape[1]
    node = np.full(num_records, root)
    active = np.flatnonzero(~trees.is_leaf[node])
    while active.size:
        current = node.take(active)
        x = inputs.take(trees.feature.take(current) * np.intp(num_records) + active)
        goes_left = x < trees.threshold.take(current)
        special_cases = np.flatnonzero(
            np.isnan(x) | (trees.type_rule.take(current) > 0)
        )
        goes_left[special_cases] = turns_left(
            trees, current[special_cases], x[special_cases]
        )
        node[active] = current = trees.children.take(2 * current + goes_left)
        active = active.compress(~trees.is_leaf.take(current))
    return node


def _build_leaf_masks(trees: Trees, tree_idx: np.ndarray) -> SimpleNamespace | None:
    """Build QuickScorer bitmask tables that replace tree traversal (Lucchese et al., SIGIR 2015).

    For each feature and each bin between its thresholds, one bitmask per tree marks the leaves
    that remain reachable. The bitwise AND over all features leaves exactly one bit set per tree.
    Return None if any tree has more than 64 leaves or the tables would be too large.
    """
    leaf_counts = np.bincount(tree_idx, trees.is_leaf).astype(np.intp)
    if (
        leaf_counts.max() > 64
        or len(np.unique(trees.threshold)) * len(leaf_counts) > _MAX_MASKS
    ):
        return None
    mask_dtype = np.uint32 if leaf_counts.max() <= 32 else np.uint64
    first_leaf = np.cumsum(leaf_counts) - leaf_counts
    bit_positions = np.cumsum(trees.is_leaf) - trees.is_leaf - first_leaf[tree_idx]
    subtree_masks = trees.is_leaf.astype(mask_dtype) << bit_positions.astype(mask_dtype)
    right, left = trees.children.T
    for _ in range(leaf_counts.max()):
        subtree_masks = subtree_masks[left] | subtree_masks[right]

    by_feature = []
    for feature in np.unique(trees.feature[~trees.is_leaf]):
        splits = np.flatnonzero((trees.feature == feature) & ~trees.is_leaf)[:, None]
        if trees.type_rule[splits].any():
            lower_bound = -1
            edges = np.arange(trees.type_goes_left.shape[1] - 1.0)
        else:
            lower_bound = -np.inf
            edges = np.unique(trees.threshold[splits])
        goes_left = turns_left(trees, splits, np.r_[lower_bound, edges, np.nan])
        reachable = ~np.where(
            goes_left, subtree_masks[right[splits]], subtree_masks[left[splits]]
        )
        table = np.tile(subtree_masks[trees.roots], (len(edges) + 2, 1))
        np.bitwise_and.at(table.T, tree_idx[splits[:, 0]], reachable)
        by_feature.append((feature, edges, table))
    return SimpleNamespace(
        by_feature=by_feature,
        all_leaves=subtree_masks[trees.roots],
        first_leaf=first_leaf,
        values=trees.value[trees.is_leaf],
    )
