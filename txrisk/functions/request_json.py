"""Parsing of request bodies of the form ``{"records": [{...}, ...]}``.

Spark can read any JSON value as a string, the only type that never fails on a value later
overridden by a duplicate key. But that makes the string "5" indistinguishable from the number 5,
and an array from a string containing one. To preserve the distinction, every JSON string,
including keys, is prefixed with a marker character before parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKER = "~"
# Possessive quantifiers and an optional closing quote prevent backtracking on any input.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Infinity aliases that Spark's parser accepts but the service's parser rejects.
_INFINITY_ALIAS_PATTERN = r"INF|\+Inf"


def extract_records_json(body_col: str, allow_non_finite: bool = True) -> Column:
    """Extract the ``records`` array as marked JSON; null unless the body is an object with one.

    ``allow_non_finite`` permits unquoted NaN, Infinity and -Infinity, which strict JSON forbids.
    """
    marked = F.regexp_replace(body_col, _STRING_PATTERN, f'"{_MARKER}$1')
    # The parser ignores anything after the first JSON value, so wrap the body in an array between
    # two unforgeable sentinels. They parse at the expected indexes only if it is exactly one value.
    sentinel = F.xxhash64(body_col).cast("string")
    sentinel_json = F.concat(F.lit(f'{{"{_MARKER}records":'), sentinel, F.lit("}"))
    wrapped = F.concat(
        F.lit('{"parts":['),
        F.concat_ws(",", sentinel_json, marked, sentinel_json),
        F.lit("]}"),
    )
    has_inf_alias = F.rlike(body_col, F.lit(_INFINITY_ALIAS_PATTERN))
    has_inf_alias &= F.regexp_replace(body_col, _STRING_PATTERN, "").rlike(
        _INFINITY_ALIAS_PATTERN
    )

    def extract_if_valid(parsed: Column) -> Column:
        first, records_json, last = (
            F.get(parsed["parts"], i)[f"{_MARKER}records"] for i in range(3)
        )
        is_valid = (
            parsed["corrupt"].isNull()
            & (first == last)
            & (first == sentinel)
            & ~has_inf_alias
        )
        return F.when(is_valid & records_json.startswith("["), records_json)

    schema = f"parts array<struct<`{_MARKER}records`: string>>"
    return _parse_json(wrapped, schema, allow_non_finite, extract_if_valid)


def parse_records(records_col: str, features: Sequence[str]) -> Column:
    """Parse the output of ``extract_records_json``; return null if any record is not an object.

    Each record is a struct of ``features`` as marked strings, for ``string_sql`` and ``value_sql``.
    """

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & F.forall(parsed["records"], F.isnotnull)
        return F.when(is_valid, parsed["records"])

    def build_records_type(prefix: str) -> str:
        return f"array<struct<{', '.join(f'`{prefix}{name}`: string' for name in features)}>>"

    wrapped = F.concat(F.lit('{"records":'), records_col, F.lit("}"))
    records = _parse_json(
        wrapped, f"records {build_records_type(_MARKER)}", True, extract_if_valid
    )
    return records.cast(build_records_type(""))


def extract_record_keys(records_col: str) -> Column:
    """Return the original keys, in order, of each record from ``extract_records_json``."""
    records = F.from_json(records_col, "array<map<string, string>>")

    def get_unmarked_keys(record: Column) -> Column:
        return F.transform(F.map_keys(record), lambda key: F.substr(key, F.lit(2)))

    return F.transform(records, get_unmarked_keys)


def string_sql(marked: str) -> str:
    """Build SQL that strips the marker from a JSON string, returning null for other types."""
    return f"if(startswith({marked}, '{_MARKER}'), substr({marked}, 2), null)"


def value_sql(marked: str) -> str:
    """Build SQL for the text of a marked value, quoted or not. An unquoted NaN becomes null."""
    return f"coalesce({string_sql(marked)}, if({marked} <> 'NaN', {marked}, null))"


def _parse_json(
    text: Column, schema: str, allow_non_finite: bool, extract_fn
) -> Column:
    """Parse ``text`` once, capturing malformed input in ``corrupt``, and apply ``extract_fn``."""
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
        "columnNameOfCorruptRecord": "corrupt",
    }
    return F.transform(
        F.array(F.from_json(text, f"{schema}, corrupt string", options)), extract_fn
    )[0]
