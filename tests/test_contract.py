import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tests.support import physical_plan
from txrisk.functions.numbers import input_number
from txrisk.operators import categories
from txrisk.operators.contract import ContractError, FeatureContract, align_columns
from txrisk.sources.tables import create_literal_df

VALID_NUMERIC_CASES = {
    "7": 7.0,
    " -1.5e2 ": -150.0,
    "+.5": 0.5,
    "5.": 5.0,
    "true": 1.0,
    "false": 0.0,
}
INVALID_NUMERIC_CASES = [
    "",
    " ",
    "7\n",
    *". e5 3d 1f 0x10 NaN Infinity 1e999 １２ TRUE".split(),
]


@pytest.fixture
def records(spark):
    rows = [
        ("5", 1, "A", "x"),
        ("", 2, "A", "x"),
        ("many", 3, "Z", "x"),
        ("1", 4, None, "x"),
    ]
    return create_literal_df(
        spark, rows, "amount string, id int, type string, memo string"
    )


def test_input_number_parses_valid_strings_and_nulls_invalid_ones(spark):
    input_df = create_literal_df(
        spark,
        [(text,) for text in [*VALID_NUMERIC_CASES, *INVALID_NUMERIC_CASES]],
        "text string",
    )
    actual = dict(input_df.select("text", input_number("text")).collect())
    assert actual == VALID_NUMERIC_CASES | dict.fromkeys(INVALID_NUMERIC_CASES)


def test_contract_orders_casts_and_validates_columns(records):
    validated_df = FeatureContract(["type", "amount"], ["A"], keep=["id"]).transform(
        records
    )
    assert [tuple(row) for row in validated_df.collect()] == [
        (1, "A", 5.0, [], True),
        (2, "A", None, [], True),
        (3, "Z", None, ["type", "amount"], False),
        (4, None, 1.0, ["type"], False),
    ]
    assert "Python" not in physical_plan(validated_df)


def test_contract_without_vocabulary_accepts_any_type(records, output):
    FeatureContract(["type", "amount"]).save(output)
    validated_df = FeatureContract.load(output).transform(records)
    assert [row.bad_columns for row in validated_df.collect()] == [
        [],
        [],
        ["amount"],
        [],
    ]


def test_numeric_columns_accept_nan_and_reject_infinity(spark):
    rows = [("A", True, number) for number in (2.0, math.nan, math.inf)]
    typed_df = create_literal_df(
        spark, rows, "type string, flag boolean, number double"
    )
    validated_df = (
        FeatureContract(typed_df.columns)
        .transform(typed_df)
        .drop("type", "bad_columns")
    )
    assert validated_df.collect() == [(1, 2, True), (1, None, True), (1, None, False)]


def test_strict_mode_error_reports_invalid_values(records):
    strict_contract = FeatureContract(["type", "amount"], ["A"], strict=True)
    assert strict_contract.transform(records.filter("id <= 2")).count() == 2
    with pytest.raises(PySparkException, match='"type":"Z","amount":"many"'):
        strict_contract.transform(records.filter("id <= 3")).count()


def test_missing_column_error_reports_column_name(records):
    with pytest.raises(ContractError, match=r"Missing required features \['speed'\]"):
        FeatureContract(["type", "speed"]).transform(records)


def test_contract_round_trips_in_saved_ml_pipeline(records, output):
    assembler = VectorAssembler(
        inputCols=["amount"], outputCol="features", handleInvalid="keep"
    )
    pipeline = Pipeline(stages=[FeatureContract(["type", "amount"], ["A"]), assembler])
    pipeline.fit(records).save(output)
    validated_df = PipelineModel.load(output).transform(records)
    assert [row.accepted for row in validated_df.collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_align_columns_drops_extra_and_ignores_missing_columns(records):
    aligned_df = align_columns(records, ["type", "speed", "amount"], keep=["id"])
    assert aligned_df.columns == ["id", "type", "amount"]


def test_oversized_vocabulary_raises_instead_of_truncating(spark):
    types_df = spark.range(categories.MAX_VOCABULARY + 1).selectExpr(
        "string(id) AS type"
    )
    with pytest.raises(ValueError, match="distinct types"):
        categories.fit_vocabulary(types_df)
