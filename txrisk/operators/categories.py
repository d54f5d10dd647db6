"""Vocabulary fitting, ordinal encoding and one-hot encoding for transaction types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import input_number
from txrisk.functions.planning import constant_array
from txrisk.operators.ordered import with_row_index
from txrisk.schema import CATEGORY_COL, NUMERIC_INPUTS
from txrisk.session import collect_at_most, materialize

# The vocabulary is stored with the model, so it must be small. Higher cardinality indicates bad data.
MAX_VOCABULARY = 10_000


def category_vocabulary(transactions: DataFrame) -> DataFrame:
    """Return each type with its row count and ``type_code``, its index in code point order."""
    counts = (
        transactions.filter(F.isnotnull(CATEGORY_COL)).groupBy(CATEGORY_COL).count()
    )
    return with_row_index(materialize(counts), [CATEGORY_COL], "place").selectExpr(
        CATEGORY_COL, "int(place) AS type_code", "count AS row_count"
    )


def fit_vocabulary(transactions: DataFrame) -> list[str]:
    """Collect the distinct types, ordered by type code, to store with a model."""
    types = transactions.select(CATEGORY_COL).dropna().distinct()
    return sorted(
        name for (name,) in collect_at_most(types, MAX_VOCABULARY, "distinct types")
    )


def category_code(category: Column, vocabulary: Sequence[str]) -> Column:
    """Return a type's vocabulary index, -1 for an unknown type, or null for a null type."""
    return (F.array_position(constant_array(vocabulary, "string"), category) - 1).cast(
        "int"
    )


def one_hot(code_col: str, size: int) -> Column:
    """One-hot encode ``code_col`` as an array of length ``size``; a code of -1 gives all zeros."""
    indicators = ", ".join(f"if({code_col} = {index}, 1d, 0d)" for index in range(size))
    return F.expr(f"cast(array({indicators}) AS array<double>)")


def encode_records(records: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Encode untyped records as a type code (boosted trees) and a full feature array (forest)."""
    code = F.coalesce(category_code(F.col(CATEGORY_COL), vocabulary), F.lit(-1))
    numeric_inputs = F.array(*map(input_number, NUMERIC_INPUTS))
    inputs = F.concat(one_hot("type_code", len(vocabulary)), numeric_inputs).alias(
        "one_hot_inputs"
    )
    return records.withColumn("type_code", code).select(
        "record_id", "type_code", inputs
    )


def unseen_categories(
    records: DataFrame, vocabularies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Per model version, the types in ``records`` that are null or outside its vocabulary."""
    unseen_exprs = [
        F.when(
            F.isnull(CATEGORY_COL) | ~F.col(CATEGORY_COL).isin(list(vocabulary)),
            version,
        )
        for version, vocabulary in vocabularies.items()
    ]
    versions = F.array_compact(F.array(*unseen_exprs).cast("array<string>"))
    return (
        records.withColumn("model_version", F.explode(versions))
        .groupBy("model_version", CATEGORY_COL)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("caller").alias("caller_count"),
            F.min("record_id").alias("first_record_id"),
        )
    )
