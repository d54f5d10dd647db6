"""Test request validation and scoring. All request bodies, including malformed ones, are synthetic."""

import json

import pytest

from tests.support import create_df, physical_plan, read_text_folder
from txrisk.jobs.scoring import answer_requests, sort_requests
from txrisk.operators.requests import explode_request_records, route_requests
from txrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS
from txrisk.sources.model_store import ModelNotFound

RECORD = {"type": "TRANSFER", **dict.fromkeys(NUMERIC_INPUTS, 2), "amount": 640.0}
OTHER_RECORD = RECORD | {"amount": 90000.0, "tx_max_amt_2h": 90000.0}


def body(*records):
    return json.dumps({"records": records})


def make_record_without(key):
    return {name: value for name, value in RECORD.items() if name != key}


def make_body_with_raw_fields(raw_fields):
    return body(RECORD).replace("}]", f", {raw_fields}}}]")


BODIES_BY_OUTCOME = {
    "ok": [
        body(RECORD),
        f" \n{body(RECORD)}\n",
        body(RECORD, make_record_without("amount")),
        body(RECORD | {"amount": None}),
        body(RECORD | {"amount": ""}),
        body(RECORD | {"is_returning_user": True}),
        make_body_with_raw_fields('"amount": "x", "amount": 1'),
        make_body_with_raw_fields('"amount": NaN, "extra": [Infinity, "+Inf", "INF"]'),
        make_body_with_raw_fields('"type": {"a": 1, "a": 2}, "type": "DEBIT"'),
        make_body_with_raw_fields(
            f'"memo": {json.dumps("a quoted \" and a \\" * 50_000)}'
        ),
        *(
            json.dumps({"seal": extra, "records": [RECORD]})
            for extra in ("abc", True, 1.5)
        ),
        json.dumps({"~records": 5, "corrupt": 1, "parts": [], "records": [RECORD]}),
        *(
            f'{{"records": {first}, {body(RECORD)[1:]}'
            for first in ("5", "[5]", '{"a": [1]}')
        ),
        make_body_with_raw_fields('"extra": {"a": 1, "a": [null]}'),
        body(RECORD).replace('"type"', f'"\\u{ord("t"):04x}ype"'),
    ],
    "malformed": [
        None,
        "",
        "{}",
        "[]",
        f"[{body(RECORD)}]",
        body(RECORD)[:-1],
        body(RECORD) + " x",
        body(RECORD) + "]}",
        body(RECORD) + "," + body(RECORD),
        body(RECORD).replace('"', "'"),
        body(RECORD).replace("}]", "},]"),
        body(RECORD, None),
        body(RECORD, "text"),
        body([RECORD]),
        json.dumps({"records": RECORD}),
        json.dumps({"records": json.dumps([RECORD])}),
        json.dumps({"Records": [RECORD]}),
        make_body_with_raw_fields('"amount": -NaN'),
        make_body_with_raw_fields('"amount": +Infinity'),
        make_body_with_raw_fields('"extra": -INF'),
        body(RECORD)[:-1] + ', "records": 5}',
        body(RECORD)[:-1] + f', "records": {json.dumps(json.dumps([RECORD]))}}}',
        '{}], "parts": [{}, ' + body(RECORD),
        '"' + '\\"' * 200_000,
        make_body_with_raw_fields('"amount": 007'),
    ],
    "empty": [body()],
    "missing_features": [
        body({}),
        body(make_record_without("amount") | {"Amount": 1, "type": "?"}),
    ],
    "unknown_category": [
        body(RECORD | {"type": "transfer", "amount": "x"}),
        body(RECORD | {"type": None}),
        body(RECORD | {"type": ["TRANSFER"]}),
        body(RECORD, make_record_without("type")),
        body(RECORD | {"type": "~TRANSFER"}),
        make_body_with_raw_fields('"type": {"a": 1, "a": 2}'),
        make_body_with_raw_fields('"type": NaN'),
    ],
    "not_numeric": [
        body(RECORD, RECORD | {"amount": "abc"}),
        body(RECORD | {"amount": [1]}),
        make_body_with_raw_fields('"amount": 1e999'),
        make_body_with_raw_fields('"amount": "NaN"'),
        make_body_with_raw_fields('"amount": Infinity'),
        make_body_with_raw_fields('"amount": -Infinity'),
    ],
}


def create_requests_df(spark, *bodies, **columns):
    rows = [{"request_id": n, "body": text, **columns} for n, text in enumerate(bodies)]
    return create_df(spark, "score_requests", rows)


def test_route_requests_assigns_expected_outcomes(spark, model):
    expected = {
        text: outcome
        for outcome, bodies in BODIES_BY_OUTCOME.items()
        for text in bodies
    }
    routed_df = route_requests(create_requests_df(spark, *expected), model.contract)
    assert dict(routed_df.select("body", "outcome").collect()) == expected


def test_missing_model_returns_503_unless_body_is_malformed(spark):
    routed_df = route_requests(
        create_requests_df(spark, body(RECORD), body(), "{"), None
    )
    assert [row.status_code for row in routed_df.collect()] == [503, 503, 422]


def test_non_string_type_is_parsed_as_null(spark):
    records = [
        {"type": value, "b": 1, "a": {"c": 1}} for value in ("5", 5, "true", True, None)
    ]
    parsed_rows = explode_request_records(
        create_requests_df(spark, body(*records))
    ).collect()
    assert [row.type for row in parsed_rows] == ["5", None, "true", None, None]
    assert parsed_rows[0].extra_keys == ["a", "b"]


def test_score_is_unaffected_by_key_order_extra_keys_and_quoted_numbers(spark, model):
    variants = [
        dict(reversed(RECORD.items())),
        RECORD | {"memo": "x"},
        RECORD | {"amount": "640"},
    ]
    batch_response, single_response = model.answer(
        create_requests_df(
            spark, body(RECORD, OTHER_RECORD, *variants), body(OTHER_RECORD)
        )
    ).collect()
    base_score, other_score, *variant_scores = batch_response.probabilities
    assert variant_scores == [base_score] * 3
    assert [other_score] == single_response.probabilities != [base_score]


def test_request_scoring_avoids_shuffles_and_redundant_json_parsing(spark, model):
    plan = physical_plan(
        model.answer(create_requests_df(spark, body(RECORD))).filter(
            "status_code = 200"
        )
    )
    assert "Exchange" not in plan
    # One parse each for the envelope, the records and (only if a value is missing) the record keys.
    assert plan.count("from_json") <= 3


def test_responses_are_json_lines_without_null_fields(spark, sample, output):
    with_proba_df = create_requests_df(spark, body(RECORD, OTHER_RECORD))
    without_proba_df = create_requests_df(
        spark, None, body(RECORD), return_proba=False
    ).filter("request_id = 1")
    answer_requests(
        with_proba_df.union(without_proba_df),
        f"{output}/models",
        output,
        sample,
        "0.1.0",
    )

    lines = read_text_folder(f"{output}/responses").splitlines()
    full_response, minimal_response = sorted(
        map(json.loads, lines), key=lambda response: response["request_id"]
    )
    assert len(full_response["predictions"]) == len(full_response["probabilities"]) == 2
    assert set(minimal_response) == {
        "request_id",
        "predictions",
        "model_version",
        "inference_ms",
    }
    assert (
        minimal_response["model_version"] == "0.1.0"
        and minimal_response["inference_ms"] > 0
    )


def test_job_fails_if_model_is_missing_from_store_and_fallback(spark, output):
    with pytest.raises(ModelNotFound):
        answer_requests(
            create_requests_df(spark, body(RECORD)),
            f"{output}/a",
            output,
            f"{output}/b",
        )


def test_rejected_requests_include_body_and_error_detail(spark, model, output):
    invalid_records = [
        {"type": "DEBIT"},
        RECORD | {"type": "GIFT"},
        RECORD | {"amount": "x"},
    ]
    bodies = [body(record) for record in invalid_records]
    requests_df = create_requests_df(spark, *bodies, body(RECORD))
    accepted_df, rejected_df = sort_requests(requests_df, model.contract, output)
    rows = rejected_df.orderBy("request_id").collect()
    missing_error, category_error, numeric_error = (
        json.loads(row.detail) for row in rows
    )

    assert [(row.body, row.status_code) for row in rows] == list(
        zip(bodies, [422, 400, 400])
    )
    assert missing_error["missing_features"] == list(NUMERIC_INPUTS)
    assert missing_error["expected_features"] == list(MODEL_INPUTS)
    assert missing_error["received_columns"] == ["type"]
    assert category_error["unknown_types"] == ["GIFT"]
    assert category_error["allowed_types"] == model.contract.vocabulary()
    assert numeric_error["unreadable_features"] == ["amount"]
    assert accepted_df.first().records[0].amount == 640
