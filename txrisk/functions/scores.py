"""Column expressions that derive predictions and loss from a fraud probability."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.schema import LABEL_COL

DECISION_THRESHOLD = 0.5
# Keeps the loss finite when a model assigns zero probability to the true class.
MIN_PROBABILITY = 1e-16


def is_flagged(probability: Column | str) -> Column:
    """Return whether a probability exceeds the fraud threshold. Exactly 0.5 is not flagged."""
    column = F.col(probability) if isinstance(probability, str) else probability
    return column > DECISION_THRESHOLD


def prediction(probability: Column | str) -> Column:
    """Return the predicted class: 1 for fraud, 0 otherwise, or null if the probability is null."""
    return is_flagged(probability).cast("int")


def has_label() -> Column:
    """Return whether a row has a valid label (0 or 1)."""
    return F.col(LABEL_COL).isNotNull() & F.col(LABEL_COL).isin(0, 1)


def cross_entropy(probability: str) -> Column:
    """Return the log loss: the negative natural log of the probability of the row's true class."""
    true_class_prob = f"if({LABEL_COL} = 1, {probability}, 1 - {probability})"
    return F.expr(f"0 - ln(greatest({true_class_prob}, {MIN_PROBABILITY}d))")
