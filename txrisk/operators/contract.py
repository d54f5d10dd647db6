"""The input contract saved with a model: required columns, column order and allowed values."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txrisk.functions.numbers import finite_or_null, input_number
from txrisk.functions.planning import evaluate_once
from txrisk.schema import CATEGORY_COL, MODEL_INPUTS

UNKNOWN_CATEGORY = "unknown_category"
NOT_NUMERIC = "not_numeric"


class ContractError(ValueError):
    """Raised when a DataFrame violates a model's input contract."""


class FeatureContract(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Validates and casts model inputs. Can be used as a stage in any Spark ML pipeline.

    ``transform`` returns the ``keep`` columns, then ``features`` in order with numeric features
    cast to double, then ``bad_columns`` and ``accepted``. All other columns are dropped. Missing
    numeric values are allowed. If ``categories`` is unset, every transaction type is accepted. In
    ``strict`` mode, the first invalid row fails the job with an error listing its invalid values.
    """

    features = Param(
        Params._dummy(), "features", "inputs in order", TypeConverters.toListString
    )
    categories = Param(
        Params._dummy(), "categories", "known types", TypeConverters.toListString
    )
    keep = Param(
        Params._dummy(), "keep", "columns to pass on", TypeConverters.toListString
    )
    strict = Param(
        Params._dummy(), "strict", "fail on a bad row", TypeConverters.toBoolean
    )

    def __init__(
        self,
        features: Sequence[str] = MODEL_INPUTS,
        categories: Sequence[str] | None = None,
        keep: Sequence[str] = (),
        strict: bool = False,
    ):
        super().__init__()
        self._set(features=list(features), keep=list(keep), strict=strict)
        if categories is not None:
            self._set(categories=list(categories))

    def feature_names(self) -> list[str]:
        """Return all feature names, in order."""
        return self.getOrDefault(self.features)

    def numeric_names(self) -> list[str]:
        """Return the numeric feature names, in order."""
        return [name for name in self.feature_names() if name != CATEGORY_COL]

    def vocabulary(self) -> list[str] | None:
        """Return the allowed categories, or None if unrestricted."""
        return (
            self.getOrDefault(self.categories)
            if self.isDefined(self.categories)
            else None
        )

    def keeping(self, *columns: str, strict: bool = False) -> "FeatureContract":
        """Return a copy of this contract that passes ``columns`` through."""
        return FeatureContract(self.feature_names(), self.vocabulary(), columns, strict)

    def knows(self, category: Column) -> Column:
        """Return whether ``category`` is allowed. The result is never null."""
        vocabulary = self.vocabulary()
        if vocabulary is None:
            return F.lit(True)
        return category.isNotNull() & category.isin(vocabulary)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.feature_names()
        missing = [name for name in features if name not in dataset.columns]
        if missing:
            raise ContractError(
                f"Missing required features {missing}: "
                f"expected {features}, received {dataset.columns}"
            )

        keep = self.getOrDefault(self.keep)
        typed = align_columns(
            dataset, features, [n for n in keep if n not in features]
        ).select(
            *keep,
            *(self._typed(dataset, name).alias(name) for name in features),
            F.struct(*features).alias("_given"),
        )
        violations = [F.when(self._is_bad(dataset, name), name) for name in features]
        validated = typed.withColumn(
            "bad_columns", F.array_compact(F.array(*violations))
        )
        validated = validated.withColumn("accepted", F.expr("size(bad_columns) = 0"))
        if self.getOrDefault(self.strict):
            # Wrap the assertion in a generator so it is evaluated even though its column is unused.
            assertion = evaluate_once(F.assert_true("accepted", self._complaint()))
            validated = validated.withColumn("_check", assertion)
        return validated.drop("_given", "_check")

    def _typed(self, dataset: DataFrame, name: str) -> Column:
        if name == CATEGORY_COL:
            return F.col(name)
        return (
            finite_or_null(f"double(`{name}`)")
            if _is_numeric(dataset, name)
            else input_number(name)
        )

    def _is_bad(self, dataset: DataFrame, name: str) -> Column:
        raw_col = f"_given.`{name}`"
        if name == CATEGORY_COL:
            return ~self.knows(F.col(raw_col))
        if _is_numeric(dataset, name):
            return F.expr(f"abs(double({raw_col})) = double('inf')")
        return F.expr(f"`{name}` IS NULL AND string({raw_col}) <> ''")

    def _complaint(self) -> Column:
        pairs = [
            (F.lit(n), F.col("_given")[n].cast("string")) for n in self.feature_names()
        ]
        raw_values = F.create_map(*(item for pair in pairs for item in pair))
        invalid_values = F.map_filter(
            raw_values, lambda name, _: F.array_contains("bad_columns", name)
        )
        vocabulary_hint = F.lit(f"; known types: {self.vocabulary()}")
        return F.concat(
            F.lit("Bad model inputs: "), F.to_json(invalid_values), vocabulary_hint
        )


def reject_reason() -> Column:
    """Return the reason a ``FeatureContract`` rejected a row, or null if it can be scored."""
    is_unknown_category = F.array_contains("bad_columns", CATEGORY_COL)
    return F.when(is_unknown_category, UNKNOWN_CATEGORY).when(
        ~F.col("accepted"), NOT_NUMERIC
    )


def align_columns(
    df: DataFrame, expected_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then any ``expected_cols`` present in ``df``, in order."""
    return df.select(*keep, *(name for name in expected_cols if name in df.columns))


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)
