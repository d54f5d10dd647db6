"""Expressions that keep query plans small and cheap to evaluate."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a typed array constant.

    ``lit`` builds one expression per element, each costing several JVM calls, and cannot type an
    empty list. This is a single expression, which the optimizer constant-folds into a literal.
    """
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so downstream references do not re-evaluate it.

    Predicate pushdown inlines an ordinary expression into every filter pushed past it.
    """
    return F.explode(F.array(expr))
