"""Field parsing for CSV lines whose schema is known only at run time.

``from_csv`` requires one schema for all rows and does not expose a line's field count, so it cannot
read a folder of exports that each have their own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking and stack overflows on long quoted fields.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line_col: str) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(F.col(line_col).contains('"'), regex_fields).otherwise(
        F.split(line_col, ",")
    )


def field_value_sql(field: str) -> str:
    """Build SQL that unquotes and unescapes a CSV field, returning null if it is empty."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN null
        WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""
