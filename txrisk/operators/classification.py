"""Classification metrics for predictions and probabilities that do not require sorting by score.

The input is a DataFrame of *scored rows*, with ``score``, the label and any ``group_cols``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import divide_or_zero
from txrisk.functions.scores import cross_entropy, has_label, prediction
from txrisk.schema import LABEL_COL

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}

_METRIC_COLUMNS = {"precision": "class_precision", "recall": "class_recall", "f1": "f1"}
_REPORT_LINE_FORMAT = "%12s  %9s %9s %9s %9s"


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1], dropping nulls, NaNs and failure codes."""
    return score_log.filter(F.col("score").between(0.0, 1.0))


def join_scores_with_labels(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Deduplicate valid logged scores and join them to labelled transactions."""
    # collect_set deduplicates (version, score) pairs before the only shuffle, which the join reuses.
    version_scores = F.collect_set(F.struct("model_version", "score")).alias("versions")
    scores = filter_valid_scores(score_log).groupBy("tx_id").agg(version_scores)
    labelled = transactions.filter(has_label())
    return scores.select("tx_id", F.inline("versions")).join(labelled, "tx_id")


def confusion_cell() -> Column:
    """Return the name of a scored row's confusion matrix cell, or null if it has no label."""
    cell_names = {cell: name for name, cell in CONFUSION_CELLS.items()}
    matrix = F.lit(
        [[cell_names[label, predicted] for predicted in (0, 1)] for label in (0, 1)]
    )
    return F.get(F.get(matrix, LABEL_COL), prediction("score"))


def confusion_counts() -> list[Column]:
    """Return aggregate expressions that count the rows in each confusion matrix cell."""
    predicted = prediction("score")
    return [
        F.count_if((F.col(LABEL_COL) == label) & (predicted == predicted_label)).alias(
            name
        )
        for name, (label, predicted_label) in CONFUSION_CELLS.items()
    ]


def log_loss_aggregate() -> Column:
    """Return the ``log_loss`` aggregate: unweighted mean cross-entropy over non-null scores."""
    return F.avg(F.when(F.isnotnull("score"), cross_entropy("score"))).alias("log_loss")


def log_loss(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``log_loss`` per group."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), log_loss_aggregate()
    )


def classification_report(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per actual or predicted class, treating 0/0 as 0."""
    per_class_expr = """stack(2,
        0, true_negatives, true_negatives + false_negatives, true_negatives + false_positives,
        1, true_positives, true_positives + false_positives, true_positives + false_negatives
    ) AS (class_label, correct, predicted, support)"""
    return (
        scored.groupBy(*group_cols)
        .agg(*confusion_counts())
        .selectExpr(*group_cols, per_class_expr)
        .filter("predicted + support > 0")
        .select(
            *group_cols,
            "class_label",
            divide_or_zero("correct", "predicted").alias("class_precision"),
            divide_or_zero("correct", "support").alias("class_recall"),
            F.expr("2 * correct / (predicted + support) AS f1"),
            "support",
        )
    )


def classification_summary(
    report: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and macro and support-weighted averages from a ``classification_report``."""
    return report.groupBy(*group_cols).agg(*_summary_aggregates())


def format_report(
    report: DataFrame, group_cols: Sequence[str] = (), decimals: int = 4
) -> DataFrame:
    """Format each group's ``classification_report`` and summary as a printable table in ``text``."""

    def format_line(title: Column, metric_cols: Sequence[str | None]) -> Column:
        cells = [
            F.format_string(f"%.{decimals}f", m) if m else F.lit("")
            for m in metric_cols
        ]
        return F.format_string(_REPORT_LINE_FORMAT, title, *cells, "support")

    class_line = format_line(F.col("class_label"), list(_METRIC_COLUMNS.values()))
    # Each group has one line per class, so collect_list holds at most two elements.
    class_lines = F.sort_array(F.collect_list(class_line)).alias("class_lines")
    text = F.concat_ws(
        "\n",
        F.lit(_REPORT_LINE_FORMAT % ("", "precision", "recall", "f1-score", "support")),
        "class_lines",
        format_line(F.lit("accuracy"), [None, None, "accuracy"]),
        format_line(F.lit("macro avg"), [f"macro_{name}" for name in _METRIC_COLUMNS]),
        format_line(
            F.lit("weighted avg"), [f"weighted_{name}" for name in _METRIC_COLUMNS]
        ),
    )
    summary = report.groupBy(*group_cols).agg(class_lines, *_summary_aggregates())
    return summary.filter("support > 0").select(*group_cols, text.alias("text"))


def _summary_aggregates() -> list[Column]:
    def weighted_avg(column: str, name: str) -> Column:
        return F.expr(f"sum({column} * support) / sum(support) AS {name}")

    return [
        F.sum("support").alias("support"),
        weighted_avg("class_recall", "accuracy"),
        *(
            F.avg(column).alias(f"macro_{name}")
            for name, column in _METRIC_COLUMNS.items()
        ),
        *(
            weighted_avg(column, f"weighted_{name}")
            for name, column in _METRIC_COLUMNS.items()
        ),
    ]
