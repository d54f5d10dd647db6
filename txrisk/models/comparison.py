"""Model evaluation: metrics on labelled data, model comparison and permutation importance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import day_number
from txrisk.functions.scores import cross_entropy, is_flagged
from txrisk.models.fraud_model import FraudModel
from txrisk.operators.activity import HOURLY_TOTALS_SCHEMA
from txrisk.operators.arrival import features_on_arrival
from txrisk.operators.classification import CONFUSION_CELLS, confusion_counts
from txrisk.operators.features import temporal_features
from txrisk.operators.ordered import MIN_CHUNK_ROWS, compute_chunk_size
from txrisk.operators.ranking import auc_from_counts, score_counts
from txrisk.schema import CATEGORY_COL, LABEL_COL, SEED
from txrisk.session import materialize
from txrisk.sources.tables import create_empty_df


def evaluate_models(models: Sequence[FraudModel], df: DataFrame) -> DataFrame:
    """Compute each model's confusion counts, AUC and log loss in one pass over labelled features.

    Rows whose type is unknown to a model are excluded and counted in ``rejected_rows``.
    """
    keys = ["model_version"]

    def build_score_struct(model: FraudModel) -> Column:
        score = F.when(model.contract.knows(F.col(CATEGORY_COL)), model.probability())
        return F.struct(
            F.lit(model.version).alias("model_version"), score.alias("score")
        )

    model_scores = df.select(
        LABEL_COL, F.array(*map(build_score_struct, models)).alias("verdicts")
    )
    loss = F.sum(cross_entropy("score")).alias("loss")
    scored = model_scores.select(LABEL_COL, F.inline("verdicts"))
    counts = score_counts(scored, keys, *confusion_counts(), loss)
    metrics = auc_from_counts(
        counts.filter("score IS NOT NULL"), keys, [*CONFUSION_CELLS, "loss"]
    )
    rejected = counts.filter("score IS NULL").selectExpr(
        *keys, "frauds + non_frauds AS rejected_rows"
    )

    versions = df.sparkSession.tvf.explode(
        F.lit([model.version for model in models])
    ).toDF(*keys)
    return (
        versions.join(metrics, keys, "left")
        .join(rejected, keys, "left")
        .selectExpr(
            *keys,
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("rejected_rows", *CONFUSION_CELLS)
            ),
            "auc",
            "loss / (frauds + non_frauds) AS log_loss",
        )
    )


def compare_shadow_model(
    current: FraudModel, candidate: FraudModel, records: DataFrame
) -> DataFrame:
    """Compare two models' predictions per type, on the untyped records that both accept."""
    validated = current.contract.transform(records)
    # Drop rejected rows after aggregating, because a filter here would repeat the contract's parsing.
    both_accept = F.col("accepted") & candidate.contract.knows(F.col(CATEGORY_COL))
    scored = validated.select(
        CATEGORY_COL,
        F.when(both_accept, current.probability()).alias("current"),
        F.when(both_accept, candidate.probability()).alias("candidate"),
    )
    agreement = scored.groupBy(CATEGORY_COL).agg(
        *_agreement_aggregates("current", "candidate")
    )
    return agreement.filter("max_gap IS NOT NULL")


def compare_online_offline(model: FraudModel, transactions: DataFrame) -> DataFrame:
    """Compare online predictions with offline ones that include late-arriving rows, per day."""
    empty_history = create_empty_df(transactions.sparkSession, HOURLY_TOTALS_SCHEMA)
    online = model.score_features(features_on_arrival(transactions, empty_history))
    offline = model.score_features(temporal_features(transactions))
    return (
        online.filter("reject_reason IS NULL")
        .selectExpr("tx_id", "step", "probability AS live")
        .join(offline.selectExpr("tx_id", "probability AS hindsight"), "tx_id")
        .groupBy(day_number().alias("day_no"))
        .agg(*_agreement_aggregates("live", "hindsight"))
    )


def permutation_importance(
    model: FraudModel, df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the increase in log loss on labelled rows when each feature is permuted in turn.

    Rows are randomly partitioned and ordered, then values are shifted cyclically by one row within
    each partition. Every other row is thus equally likely to be a row's source, each value is used
    exactly once, and a single shuffle covers all features.
    """
    features = model.contract.feature_names()
    random_key = F.xxhash64(F.lit(seed), "tx_id").alias("draw")
    examples = materialize(df.select(random_key, *features, LABEL_COL))
    row_count = examples.count()
    num_partitions = max(
        1,
        math.ceil(row_count / compute_chunk_size(examples, row_count, MIN_CHUNK_ROWS)),
    )
    window = Window.partitionBy("ring").orderBy("draw")
    values = F.struct(features)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    permuted = (
        examples.withColumn("ring", F.pmod("draw", F.lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "ring")
        .withColumn(
            "lent",
            F.coalesce(F.lag(values).over(window), F.last(values).over(full_window)),
        )
    )

    baseline = {name: F.col(name) for name in features}
    variants = {
        f"shuffled_{name}": baseline | {name: F.col(f"lent.{name}")}
        for name in features
    }
    variants["baseline"] = baseline
    losses = permuted.select(
        LABEL_COL,
        *(
            model.probability(inputs.get).alias(name)
            for name, inputs in variants.items()
        ),
    ).agg(
        F.count("*").alias("row_count"),
        *(F.avg(cross_entropy(v)).alias(v) for v in variants),
    )
    stack_args = ", ".join(f"'{name}', shuffled_{name}" for name in features)
    return losses.selectExpr(
        "*", f"stack({len(features)}, {stack_args}) AS (feature, shuffled_loss)"
    ).selectExpr(
        "feature",
        "row_count",
        "baseline AS baseline_loss",
        "shuffled_loss",
        "shuffled_loss - baseline AS importance",
    )


def _agreement_aggregates(first: str, second: str) -> list[Column]:
    """Return aggregate expressions that compare two probability columns."""
    a, b = is_flagged(first), is_flagged(second)
    return [
        F.count_if(a & b).alias("both_flag"),
        F.count_if(a & ~b).alias(f"only_{first}"),
        F.count_if(~a & b).alias(f"only_{second}"),
        F.count_if(~a & ~b).alias("neither_flags"),
        F.expr(f"avg(abs({first} - {second})) AS mean_gap"),
        F.expr(f"max(abs({first} - {second})) AS max_gap"),
    ]
