"""A fraud model: a version, an input contract and a tree ensemble."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scores import prediction
from txrisk.models.trees import to_feature_matrix, compile_trees, sum_leaf_values
from txrisk.operators.categories import category_code
from txrisk.operators.contract import UNKNOWN_CATEGORY, FeatureContract, reject_reason
from txrisk.operators.requests import is_accepted, route_requests
from txrisk.schema import CATEGORY_COL

BOOSTED, FOREST = "boosted", "forest"

# Every executor holds a copy of the trees, so training and loading reject larger models.
MAX_NODES = 20_000_000


@dataclass(frozen=True, eq=False)
class FraudModel:
    """Scores tables and requests, in batch or streaming mode, without a shuffle.

    ``nodes`` has the columns of the ``model_nodes`` table except the version. If ``s`` is the sum
    of a record's leaf values, its fraud probability is ``1 / (1 + exp(-s))`` for boosted trees,
    and ``s`` divided by the number of trees for a forest.
    """

    version: str
    kind: str
    contract: FeatureContract
    nodes: pa.Table

    def __post_init__(self) -> None:
        if self.kind not in (BOOSTED, FOREST):
            raise ValueError(f"Unknown kind of model '{self.kind}'")
        if not 0 < self.nodes.num_rows <= MAX_NODES:
            raise ValueError(
                f"Model {self.version} must have between 1 and {MAX_NODES} nodes"
            )

    @cached_property
    def tree_count(self) -> int:
        """The number of trees."""
        return pc.count_distinct(self.nodes["tree_no"]).as_py()

    @cached_property
    def trees(self) -> Broadcast:
        """The compiled trees, broadcast to each executor once and reused across calls."""
        compiled = compile_trees(
            self.nodes, self.contract.feature_names(), self._vocabulary
        )
        return SparkSession.active().sparkContext.broadcast(compiled)

    def first_trees(self, num_trees: int) -> "FraudModel":
        """Return the model truncated to its first ``num_trees`` boosting rounds."""
        return replace(self, nodes=self.nodes.filter(pc.field("tree_no") < num_trees))

    def inputs(self, get_column: Callable[[str], Column] = F.col) -> list[Column]:
        """Return the feature columns encoded as doubles. ``get_column`` resolves each by name."""
        return [
            (
                category_code(get_column(name), self._vocabulary)
                if name == CATEGORY_COL
                else get_column(name)
            ).cast("double")
            for name in self.contract.feature_names()
        ]

    def probability(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return the fraud probability for typed features, read from the row's columns by default.

        Inputs are not validated: an unseen transaction type matches none of the known categories.
        """
        trees = self.trees

        @F.arrow_udf("double")
        def sum_of_leaves(*inputs: pa.Array) -> pa.Array:
            return pa.array(sum_leaf_values(trees.value, to_feature_matrix(inputs)))

        return self._from_sum(sum_of_leaves(*self.inputs(get_column)))

    def score_features(self, features: DataFrame) -> DataFrame:
        """Add ``probability``, ``prediction``, ``model_version`` and ``reject_reason``.

        Features must already be typed, so rows are rejected only for an unknown transaction type.
        """
        is_unknown = ~self.contract.knows(F.col(CATEGORY_COL))
        return self._scored(
            features.withColumn("reject_reason", F.when(is_unknown, UNKNOWN_CATEGORY))
        )

    def score_records(
        self, records: DataFrame, keep: Sequence[str] = (), strict: bool = False
    ) -> DataFrame:
        """Validate and cast any table using the contract, then score it like ``score_features``."""
        validated = self.contract.keeping(*keep, strict=strict).transform(records)
        return self._scored(validated.withColumn("reject_reason", reject_reason()))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Route JSON requests and add response fields to the accepted ones.

        ``probabilities`` is null where ``return_proba`` is false. ``inference_ms`` is the inference
        time of the request's Arrow batch, prorated by the request's record count.
        """
        trees = self.trees

        @F.arrow_udf("sums array<double>, inference_ms double")
        def sums_of_leaves(records: pa.Array) -> pa.Array:
            start_time = time.perf_counter()
            sums = sum_leaf_values(
                trees.value, to_feature_matrix(records.flatten().flatten())
            )
            ms_per_record = (
                (time.perf_counter() - start_time) * 1000 / max(1, len(sums))
            )
            lengths = records.value_lengths().fill_null(0).to_numpy()
            offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
            request_sums = pa.ListArray.from_arrays(
                offsets, sums, mask=records.is_null()
            )
            inference_ms = pa.array(lengths * ms_per_record, mask=lengths == 0)
            return pa.StructArray.from_arrays(
                [request_sums, inference_ms], ["sums", "inference_ms"]
            )

        routed = route_requests(requests, self.contract)
        records = F.transform(
            "records", lambda record: F.struct(self.inputs(record.getField))
        )
        accepted = F.when(is_accepted(), records)
        return (
            routed.withColumn("result", sums_of_leaves.asNondeterministic()(accepted))
            .withColumn(
                "scores", F.transform("result.sums", lambda s: self._from_sum(s))
            )
            .select(
                *routed.columns,
                F.transform("scores", prediction).alias("predictions"),
                F.expr("if(return_proba IS FALSE, null, scores) AS probabilities"),
                F.when(is_accepted(), self.version).alias("model_version"),
                "result.inference_ms",
            )
        )

    @cached_property
    def _vocabulary(self) -> list[str]:
        declared = self.contract.vocabulary()
        if declared is None:
            return pc.unique(pc.list_flatten(self.nodes["left_types"])).to_pylist()
        return declared

    def _from_sum(self, leaf_sum: Column) -> Column:
        return (
            1 / (1 + F.exp(-leaf_sum))
            if self.kind == BOOSTED
            else leaf_sum / self.tree_count
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        probability = F.when(F.isnull("reject_reason"), self.probability())
        return df.withColumn("probability", probability).withColumns(
            {
                "prediction": prediction("probability"),
                "model_version": F.lit(self.version),
            }
        )
