"""Numeric parsing of untrusted strings, and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "3d", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(column: str) -> Column:
    """Return the value of a double column, or null if it is NaN or infinite."""
    return F.expr(f"if(abs({column}) < double('inf'), {column}, null)")


def parse_decimal(column: str) -> Column:
    """Parse a decimal string as a finite double; return null if invalid or whitespace-padded."""
    return F.expr(
        f"CASE WHEN {_is_numeric_sql(column, DECIMAL_PATTERN)} THEN double({column}) END"
    )


def parse_integer(column: str) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer; return null if invalid."""
    return F.when(F.col(column).rlike(r"^[+-]?[0-9]+\z"), F.col(column).try_cast("int"))


def parse_numeric_input_sql(expr: str) -> str:
    """Build SQL that parses a numeric model input from the SQL string expression ``expr``.

    Accepts a finite decimal number, with or without surrounding spaces, ``true`` (1) or
    ``false`` (0). Anything else yields null. The SQL form can be used inside array lambdas.
    """
    return (
        f"CASE WHEN {_is_numeric_sql(expr, f' *{DECIMAL_PATTERN} *')} THEN double({expr}) "
        f"WHEN {expr} = 'true' THEN 1d WHEN {expr} = 'false' THEN 0d END"
    )


def input_number(column: str) -> Column:
    """Parse a numeric model input from a string column; see ``parse_numeric_input_sql``."""
    return F.expr(parse_numeric_input_sql(f"string(`{column}`)"))


def sum_ignore_nulls(left: str, right: str) -> Column:
    """Add two columns, ignoring nulls as the ``sum`` aggregate does."""
    return F.expr(f"coalesce({left} + {right}, {left}, {right})")


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _is_numeric_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'^{pattern}\z' AND abs(try_cast({expr} AS double)) < double('inf')"
