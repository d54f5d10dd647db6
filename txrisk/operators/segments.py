"""Model performance by segment, and the daily queue of accounts to review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import day_number
from txrisk.functions.scores import is_flagged
from txrisk.operators.classification import join_scores_with_labels, filter_valid_scores
from txrisk.operators.features import filter_valid_transactions
from txrisk.operators.ranking import auc_from_counts, score_counts
from txrisk.schema import ACCOUNT_COL, CATEGORY_COL, LABEL_COL


def segment_quality(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Alerts, misses and exact AUC per model version, by day, by type and by account maturity."""
    valid_transactions = filter_valid_transactions(transactions)
    # Join back on tx_id, because joining on account would skew partitions for hot accounts.
    first_transactions = (
        valid_transactions.groupBy(ACCOUNT_COL)
        .agg(F.min(F.struct("step", "tx_id")).alias("first"))
        .selectExpr("first.tx_id", "'new' AS maturity")
    )
    segments = F.create_map(
        *(F.lit("day"), day_number().cast("string")),
        *(F.lit("type"), F.col(CATEGORY_COL)),
        *(F.lit("account"), F.coalesce("maturity", F.lit("returning"))),
    )
    segmented_scores = (
        join_scores_with_labels(
            score_log, valid_transactions.filter(F.isnotnull(CATEGORY_COL))
        )
        .join(first_transactions, "tx_id", "left")
        .select("*", F.explode(segments).alias("segment_kind", "segment_value"))
    )

    flagged = is_flagged("score")
    is_fraud = F.col(LABEL_COL) == 1
    agg_exprs = {
        "flagged": F.count_if(flagged),
        "caught": F.count_if(flagged & is_fraud),
        "missed_amount": F.coalesce(
            F.sum(F.when(is_fraud & ~flagged, F.col("amount"))), F.lit(0.0)
        ),
    }
    group_cols = ["model_version", "segment_kind", "segment_value"]
    counts = score_counts(
        segmented_scores,
        group_cols,
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return auc_from_counts(counts, group_cols, list(agg_exprs)).selectExpr(
        *group_cols, "frauds + non_frauds AS row_count", "frauds", *agg_exprs, "auc"
    )


def review_queue(
    score_log: DataFrame, transactions: DataFrame, length: int = 20
) -> DataFrame:
    """Return each day's ``length`` highest-risk accounts, among those with a flagged transaction."""
    flagged = filter_valid_scores(score_log).filter(is_flagged("score"))
    max_scores = flagged.groupBy("tx_id").agg(F.max("score").alias("risk"))
    rank_window = Window.partitionBy("day_no").orderBy(
        F.desc("top_score"), F.desc("flagged_count"), ACCOUNT_COL
    )
    return (
        filter_valid_transactions(transactions)
        .join(max_scores, "tx_id")
        .groupBy(day_number().alias("day_no"), ACCOUNT_COL)
        .agg(
            F.max("risk").alias("top_score"),
            F.count("*").alias("flagged_count"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("flagged_amount"),
        )
        .withColumn("queue_rank", F.row_number().over(rank_window))
        # Spark applies this limit within each task before shuffling the accounts by day.
        .filter(F.col("queue_rank") <= length)
        .select(
            "day_no",
            "queue_rank",
            ACCOUNT_COL,
            "top_score",
            "flagged_count",
            "flagged_amount",
        )
    )
