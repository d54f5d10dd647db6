"""Validate scoring requests and build their responses.

A request stays one row, with its records in an array, from parsing through scoring to the
response. It is accepted or rejected as a whole, and none of these steps needs a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import parse_numeric_input_sql
from txrisk.functions.planning import constant_array, evaluate_once
from txrisk.functions.request_json import (
    extract_records_json,
    parse_records,
    extract_record_keys,
    string_sql,
    value_sql,
)
from txrisk.operators.contract import NOT_NUMERIC, UNKNOWN_CATEGORY, FeatureContract
from txrisk.schema import CATEGORY_COL, MODEL_INPUTS, column_names

ROUTE = "/predict"

OK = "ok"
MALFORMED = "malformed"
EMPTY = "empty"
MISSING_FEATURES = "missing_features"
NO_MODEL = "no_model"

# HTTP status code and error message for each outcome.
OUTCOMES = {
    OK: (200, None),
    MALFORMED: (
        422,
        "The body must be a JSON object whose records is a list of objects",
    ),
    EMPTY: (422, "The list of records is empty"),
    MISSING_FEATURES: (422, "Missing required features"),
    UNKNOWN_CATEGORY: (400, "Unknown transaction type"),
    NOT_NUMERIC: (400, "A numeric feature cannot be read as a number"),
    NO_MODEL: (503, "No model is in service"),
}

REJECTIONS_SCHEMA = (
    "request_id bigint, received_at timestamp, caller string, return_proba boolean, body string, "
    "status_code int, outcome string, record_count int, detail string"
)

_RESPONSE_FIELDS = ("predictions", "probabilities", "model_version", "inference_ms")
_DETAIL_SCHEMA = (
    "struct<message: string, missing_features: array<string>, expected_features: array<string>, "
    "received_columns: array<string>, unknown_types: array<string>, allowed_types: array<string>, "
    "unreadable_features: array<string>>"
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. On a stream, duplicates are dropped however late they arrive."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(
    requests: DataFrame, features: Sequence[str] = MODEL_INPUTS, non_finite: bool = True
) -> DataFrame:
    """Parse ``body`` into ``records``, an ordered array of typed records, or null if malformed.

    Each record has a field per feature, plus ``unreadable``: the features that failed numeric
    parsing. With ``non_finite``, an unquoted NaN is a missing value and an unquoted Infinity a
    parse failure; without it, both make the body malformed.
    """
    numeric_features = [name for name in features if name != CATEGORY_COL]
    extractors = {name: value_sql for name in numeric_features} | {
        CATEGORY_COL: string_sql
    }
    raw_fields = ", ".join(
        f"{extractors[name](f'r.`{name}`')} AS `{name}`" for name in features
    )
    parse_exprs = {CATEGORY_COL: f"r.{CATEGORY_COL}"} | {
        n: parse_numeric_input_sql(f"r.`{n}`") for n in numeric_features
    }
    typed_fields = ", ".join(f"{parse_exprs[name]} AS `{name}`" for name in features)
    output_fields = ", ".join(f"v.`{name}` AS `{name}`" for name in features)
    parse_errors = ", ".join(
        f"if(v.`{n}` IS NULL AND r.`{n}` <> '', '{n}', null)" for n in numeric_features
    )
    # Parse each raw record ``r`` once into ``v``, then compare the two to detect parse failures.
    records_sql = f"""zip_with(
        raw_records,
        transform(raw_records, r -> struct({typed_fields})),
        (r, v) -> struct({output_fields}, array_compact(array({parse_errors})) AS unreadable))"""
    return (
        requests.withColumn(
            "listed", evaluate_once(extract_records_json("body", non_finite))
        )
        .withColumn("marked", parse_records("listed", features))
        .withColumn(
            "raw_records",
            evaluate_once(F.expr(f"transform(marked, r -> struct({raw_fields}))")),
        )
        .withColumn("records", evaluate_once(F.expr(records_sql)))
        .drop("marked", "raw_records")
    )


def explode_request_records(
    requests: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Explode strict-JSON requests to one typed row per record, with its non-feature ``extra_keys``."""
    known_keys = constant_array(features, "string")
    extra_keys = F.transform(
        extract_record_keys("listed"),
        lambda k: F.sort_array(F.array_except(k, known_keys)),
    )
    records = F.posexplode(F.arrays_zip("records", "extra_keys")).alias(
        "record_no", "record"
    )
    return (
        parse_requests(requests, features, non_finite=False)
        .filter("records IS NOT NULL")
        .select("request_id", "records", extra_keys.alias("extra_keys"))
        .select("request_id", records)
        .select("request_id", "record_no", "record.records.*", "record.extra_keys")
        .drop("unreadable")
    )


def route_requests(requests: DataFrame, contract: FeatureContract | None) -> DataFrame:
    """Parse and validate each request, adding its ``outcome``, ``status_code`` and ``record_count``.

    ``detail`` holds the error details for a rejected request. A ``contract`` of None means that no
    model is being served.
    """
    malformed = F.when(F.col("records").isNull(), MALFORMED)
    if contract is None:
        validated = parse_requests(requests).withColumn(
            "outcome", malformed.otherwise(NO_MODEL)
        )
        detail = F.from_json(F.lit("{}"), _DETAIL_SCHEMA)
    else:
        parsed = parse_requests(requests, contract.feature_names())
        parsed = _with_missing_features(parsed, contract)
        unknown_types = F.filter(
            f"records.{CATEGORY_COL}", lambda category: ~contract.knows(category)
        )
        outcome = (
            malformed.when(F.expr("size(records) = 0"), EMPTY)
            .when(F.expr("size(missing_features) > 0"), MISSING_FEATURES)
            .when(F.size(unknown_types) > 0, UNKNOWN_CATEGORY)
            .when(F.expr("exists(records, r -> size(r.unreadable) > 0)"), NOT_NUMERIC)
            .otherwise(OK)
        )
        validated = parsed.withColumn("outcome", outcome)
        detail = _build_error_detail(contract, unknown_types)

    message = _lookup_by_outcome(
        {outcome: message for outcome, (_, message) in OUTCOMES.items()}
    )
    return validated.select(
        *requests.columns,
        "records",
        _lookup_by_outcome(
            {name: status for name, (status, _) in OUTCOMES.items()}
        ).alias("status_code"),
        "outcome",
        F.array_size("records").alias("record_count"),
        F.when(~is_accepted(), detail.withField("message", message)).alias("detail"),
    )


def is_accepted() -> Column:
    """Return whether a routed request was accepted for scoring."""
    return F.col("outcome") == OK


def get_rejected_requests(routed: DataFrame) -> DataFrame:
    """Return the rejected requests with their full bodies, conforming to ``REJECTIONS_SCHEMA``."""
    rejected = routed.filter(~is_accepted()).withColumn("detail", F.to_json("detail"))
    return rejected.select(column_names(REJECTIONS_SCHEMA))


def missing_feature_errors(routed: DataFrame) -> DataFrame:
    """List the missing, expected and received features of each request that lacks features."""
    fields = ("message", "missing_features", "expected_features", "received_columns")
    incomplete_requests = routed.filter(F.col("outcome") == MISSING_FEATURES)
    return incomplete_requests.select(
        "request_id", *(f"detail.{field}" for field in fields)
    )


def assemble_responses(responses: DataFrame) -> DataFrame:
    """Select the response fields of each accepted request from the ``FraudModel.answer`` output."""
    return responses.filter(is_accepted()).select("request_id", *_RESPONSE_FIELDS)


def build_access_log(responses: DataFrame, pod: str) -> DataFrame:
    """Build a ``request_log`` row for each response. The input must include ``duration_ms``.

    Also appends the request's id, caller, outcome, inference time and record counts.
    """
    success_body = F.to_json(F.struct(*_RESPONSE_FIELDS))
    response_body = F.when(is_accepted(), success_body).otherwise(F.to_json("detail"))
    return responses.withColumns(
        {"pod": F.lit(pod), "reply": response_body}
    ).selectExpr(
        "request_id AS log_id",
        "received_at AS logged_at",
        "pod",
        "'POST' AS http_method",
        f"'{ROUTE}' || coalesce('?return_proba=' || string(return_proba), '') AS url",
        f"'{ROUTE}' AS route",
        "status_code",
        "duration_ms",
        "bigint(octet_length(body)) AS request_bytes",
        "bigint(octet_length(reply)) AS response_bytes",
        "request_id",
        "caller",
        "outcome",
        "record_count",
        "inference_ms",
        "coalesce(array_size(predictions), 0) AS scored_records",
        "coalesce(array_size(array_remove(predictions, 0)), 0) AS flagged_records",
    )


def explode_scored_records(
    responses: DataFrame, with_inputs: bool = False
) -> DataFrame:
    """Explode the ``FraudModel.answer`` output to one row per record of each accepted request.

    ``with_inputs`` adds the typed record itself, as the struct ``record``.
    """
    array_exprs = [
        "predictions AS prediction",
        "coalesce(probabilities, array()) AS probability",
    ]
    if with_inputs:
        array_exprs.append("records AS record")
    results = F.posexplode(F.arrays_zip(*map(F.expr, array_exprs))).alias(
        "record_no", "result"
    )
    records = responses.select("request_id", "model_version", results)
    return records.select("request_id", "record_no", "result.*", "model_version")


def _with_missing_features(parsed: DataFrame, contract: FeatureContract) -> DataFrame:
    """Add ``missing_features``, the features whose key is absent from every record.

    Typed records do not distinguish an absent key from a null, so the keys need a second parse.
    It is skipped in the common case where the first record has a value for every feature.
    """
    features = contract.feature_names()
    first_record_has_null = " OR ".join(
        f"get(records, 0).`{name}` IS NULL" for name in features
    )
    expected = constant_array(features, "string")
    received = F.array_distinct(F.flatten(extract_record_keys("listed")))
    return parsed.withColumn(
        "received_columns",
        F.when(F.expr(f"size(records) > 0 AND ({first_record_has_null})"), received),
    ).withColumn("missing_features", F.array_except(expected, "received_columns"))


def _build_error_detail(contract: FeatureContract, unknown_types: Column) -> Column:
    def build_outcome_fields(outcome: str, **fields: Column) -> list[Column]:
        matches_outcome = F.col("outcome") == outcome
        return [
            F.when(matches_outcome, value).alias(name) for name, value in fields.items()
        ]

    return F.struct(
        F.lit(None).alias("message"),
        *build_outcome_fields(
            MISSING_FEATURES,
            missing_features=F.col("missing_features"),
            expected_features=constant_array(contract.feature_names(), "string"),
            received_columns=F.col("received_columns"),
        ),
        *build_outcome_fields(
            UNKNOWN_CATEGORY,
            unknown_types=F.sort_array(F.array_distinct(unknown_types)),
            allowed_types=constant_array(contract.vocabulary() or [], "string"),
        ),
        *build_outcome_fields(
            NOT_NUMERIC,
            unreadable_features=F.array_distinct(F.flatten("records.unreadable")),
        ),
    ).cast(_DETAIL_SCHEMA)


def _lookup_by_outcome(values_by_outcome: dict[str, object]) -> Column:
    entries = (F.lit(part) for entry in values_by_outcome.items() for part in entry)
    return F.create_map(*entries)[F.col("outcome")]
