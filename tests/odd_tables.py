"""Small, synthetic versions of the standard tables that cover edge cases.

The data is skewed, with a third of the rows on one account. It has many tied hours and scores,
late-arriving and duplicate rows, and nulls or unusual values in every column that allows them.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from txrisk.schema import MODEL_INPUTS, NUMERIC_INPUTS

START_TIME = datetime(2025, 3, 31, tzinfo=UTC)
TRANSACTION_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
EDGE_CASE_TYPES = [None, "", "transfer", "PAYMENT ", "送金", "\U0001f4b8", "Ｔ"]
ACCOUNTS = [
    "C1",
    "c1",
    "C1 ",
    "",
    "é",
    "\U0001f600",
    "Ｃ",
    None,
    *(f"C{n}" for n in range(2, 20)),
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -0.5,
    -250.0,
    1e15,
]
NUMERIC_STRINGS = [
    " 7 ",
    "+3",
    "-1",
    "1e3",
    "2.5E-1",
    ".5",
    "5.",
    "0",
    "true",
    "false",
    "",
    None,
]
INVALID_NUMERIC_STRINGS = [
    "n/a",
    "1,204.50",
    "3d",
    "NaN",
    "Infinity",
    "１２",
    " ",
    "1e999",
    "True",
    "7\n",
    "\t7",
]


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate the rows of all nine tables, keyed by table name."""
    rng = random.Random(seed)
    history = transactions(rng, 600)
    return {
        "account_txns": history,
        "txn_feed": _generate_feed(rng, history),
        "txn_csv_lines": _generate_csv_lines(rng),
        "score_requests": _with_duplicates(
            rng, [_generate_request(rng, n) for n in range(160)]
        ),
        "batch_records": [_record(rng, n) for n in range(200)],
        "score_history": _with_duplicates(rng, _generate_scores(rng, history)),
        "request_log": _with_duplicates(
            rng, [_generate_log_entry(rng, n) for n in range(500)]
        ),
        **_generate_model_tables(rng),
    }


def transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate a shuffled transaction history with IDs ranging from negative to beyond 32 bits."""
    rows = [
        {
            "tx_id": (n - 20) * 10**7 + rng.randrange(1000),
            **_generate_transaction(rng, n // 3 - 10),
        }
        for n in range(count)
    ]
    for row in rng.sample(rows, count // 30):
        rows.append({**row, "tx_id": row["tx_id"] + 5000})
    rng.shuffle(rows)
    return rows


def generate_tree(
    rng: random.Random, tree_no: int, max_depth: int, low: int = -64
) -> list[dict]:
    """Generate a random tree's nodes. Leaf values are multiples of 1/64, so sums are exact."""
    nodes = []

    def build_subtree(depth: int) -> int:
        node = {
            "tree_no": tree_no,
            "node_no": 3 * len(nodes),
            "feature": "",
            "threshold": 0.0,
        }
        node |= {"left_types": [], "missing_left": False, "left_no": -1, "right_no": -1}
        nodes.append(node)
        if depth == max_depth or rng.random() < 0.12:
            node["leaf_value"] = rng.randint(low, 64) / 64
            return node["node_no"]
        node |= {
            "feature": rng.choice(MODEL_INPUTS),
            "missing_left": rng.random() < 0.5,
        }
        if node["feature"] == "type":
            node["left_types"] = rng.sample(TRANSACTION_TYPES, rng.randrange(4))
        else:
            node["threshold"] = rng.choice(
                [-1.0, 0.0, 1.0, 2.0, 3.0, 7.0, 250.0, 1000.0]
            )
        node |= {
            "leaf_value": 0.0,
            "right_no": build_subtree(depth + 1),
            "left_no": build_subtree(depth + 1),
        }
        return node["node_no"]

    build_subtree(0)
    return nodes


def _choose_with_bias(
    rng: random.Random, default, alternatives: list, default_probability: float = 0.85
):
    return default if rng.random() < default_probability else rng.choice(alternatives)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_transaction(rng: random.Random, hour: int) -> dict:
    return {
        "step": _choose_with_bias(
            rng, hour, [None, 40, 40, hour - 1, hour - 2, hour - 5, hour - 90], 0.6
        ),
        "type": _choose_with_bias(rng, rng.choice(TRANSACTION_TYPES), EDGE_CASE_TYPES),
        "amount": _choose_with_bias(rng, rng.randrange(8000) / 4, EDGE_CASE_AMOUNTS),
        "name_orig": _choose_with_bias(rng, "HOT", ACCOUNTS, 0.35),
        "name_dest": rng.choice(["M1", "M2", None]),
        "is_fraud": _choose_with_bias(rng, 0, [1, 1, 1, None, 2, -1], 0.7),
    }


def _generate_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    existing_ids = [row["tx_id"] for row in rng.sample(history, 25)]
    tx_ids = [
        *existing_ids,
        *(tx_id + 1 for tx_id in existing_ids[:10]),
        *range(7 * 10**9, 7 * 10**9 + 40),
    ]
    messages = [
        {
            "feed_id": n,
            "tx_id": rng.choice(tx_ids),
            "sent_at": START_TIME + timedelta(minutes=n),
        }
        | _generate_transaction(rng, rng.randrange(150, 200))
        for n in range(150)
    ]
    return _with_duplicates(rng, messages)


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    edge_cases = {
        "step": [
            "+7",
            "-3",
            "007",
            "",
            "1.0",
            " 4",
            "2147483647",
            "2147483648",
            '"9"',
            "one",
        ],
        "type": ["", '""', " PAYMENT", '"CASH,OUT"', '"say ""hi"""'],
        "amount": [
            "",
            "NaN",
            "nan",
            "1e3",
            "-.5",
            "1e999",
            "Infinity",
            " 1",
            '"1,5"',
            "2d",
        ],
        "nameOrig": ["", "c1", '"C1"'],
        "isFraud": ["1", "1", "", "2", "01", "true"],
        "memo": ['"a, ""b"", c"', '"' + 'x,""' * 3000 + '"', "back\\slash"],
    }
    defaults = {
        "step": "5",
        "type": "DEBIT",
        "amount": "12.5",
        "nameOrig": "C1",
        "isFraud": "0",
    }
    headers = {
        -4: "step,type,amount,nameOrig,isFraud",
        10: 'memo,isFraud,"nameOrig",amount,type,step,amount',
        11: "step,type,amount,nameOrig,isfraud",
        12: None,
        2**40: "isFraud,step,type,amount,nameOrig,memo",
    }
    lines = [{"file_id": 13, "line_no": 3, "line_text": "its,header,is,absent"}]
    lines.append({"file_id": 14, "line_no": 1, "line_text": headers[-4]})
    for file_id, header in headers.items():
        columns = (header or headers[-4]).replace('"', "").split(",")
        lines.append({"file_id": file_id, "line_no": 1, "line_text": header})
        for line_no in rng.sample(range(2, 90), 70):
            text = ",".join(
                _choose_with_bias(rng, defaults.get(c, ""), edge_cases.get(c, ["0"]))
                for c in columns
            )
            text = _choose_with_bias(
                rng, text, [None, "", " ", header, text + ",", "5,DEBIT"]
            )
            lines.append({"file_id": file_id, "line_no": line_no, "line_text": text})
    return lines


def _generate_request(rng: random.Random, request_id: int) -> dict:
    def generate_record() -> dict:
        edge_cases = [
            *NUMERIC_STRINGS * 4,
            *INVALID_NUMERIC_STRINGS,
            True,
            False,
            [1],
            {"a": 1},
        ]
        values = {
            n: _choose_with_bias(rng, rng.randrange(9) / 2, edge_cases, 0.93)
            for n in NUMERIC_INPUTS
        }
        values["type"] = _choose_with_bias(
            rng,
            rng.choice(TRANSACTION_TYPES),
            [*EDGE_CASE_TYPES, 5, True, ["DEBIT"]],
            0.95,
        )
        values |= _choose_with_bias(
            rng, {}, [{"Amount": 1, "é": None}, {"device": {"type": "kiosk"}}]
        )
        sampled_keys = rng.sample(
            list(values), len(values) - _choose_with_bias(rng, 0, [1, 3])
        )
        return {key: values[key] for key in sampled_keys}

    records = [generate_record() for _ in range(rng.choice([1, 1, 1, 2, 4]))]
    body = json.dumps({"trace": "x", "records": records}, indent=rng.choice([None, 1]))
    malformed_bodies = [
        None,
        "",
        body[:-9],
        body + "]",
        body.replace('"', "'"),
        json.dumps(records),
        "null",
    ]
    invalid_records = [
        [],
        None,
        [{}],
        records[0],
        [*records, 1],
        [*records, None],
        "text",
    ]
    return {
        "request_id": request_id,
        "received_at": START_TIME + timedelta(minutes=rng.randrange(40) * 15),
        "caller": rng.choice(["web", "Web", "", None]),
        "return_proba": rng.choice([True, False, None]),
        "body": _choose_with_bias(
            rng,
            body,
            malformed_bodies + [json.dumps({"records": r}) for r in invalid_records],
            0.75,
        ),
    }


def _record(rng: random.Random, index: int) -> dict:
    edge_cases = NUMERIC_STRINGS * 3 + INVALID_NUMERIC_STRINGS
    return {
        "record_id": -index,
        "caller": rng.choice(["web", "Web", "", None]),
        "type": _choose_with_bias(
            rng, rng.choice(TRANSACTION_TYPES), [*EDGE_CASE_TYPES, "NEW"]
        ),
        **{
            name: _choose_with_bias(rng, str(rng.randrange(-2, 9) / 2), edge_cases)
            for name in NUMERIC_INPUTS
        },
    }


def _generate_scores(rng: random.Random, history: list[dict]) -> list[dict]:
    edge_cases = [None, math.nan, -1.0, 1.5, 0.0, 1.0, 0.5, 0.3, 0.7]
    versions = {
        "coarse": (
            history,
            lambda is_fraud: rng.randrange(3 * is_fraud, 8 + 3 * is_fraud) / 10,
        ),
        "fine": (history, lambda is_fraud: rng.random() ** (0.5 if is_fraud else 6)),
        "no frauds": (
            [row for row in history[:60] if row["is_fraud"] == 0],
            lambda _: 0.125,
        ),
        "unknown ids": (
            [{"tx_id": 7 * 10**9 + n} for n in range(60)],
            lambda _: rng.random(),
        ),
    }
    return [
        {
            "tx_id": row["tx_id"],
            "model_version": version,
            "scored_at": START_TIME
            + timedelta(days=rng.choice([0, 1, 2, 7, 8, 20]), hours=n % 24),
            "score": _choose_with_bias(
                rng, sample_score(row.get("is_fraud") == 1), edge_cases
            ),
        }
        for version, (rows, sample_score) in versions.items()
        for n, row in enumerate(rows)
    ]


def _generate_log_entry(rng: random.Random, log_id: int) -> dict:
    time_offset = timedelta(
        seconds=rng.randrange(-240, 240) * 15, microseconds=rng.choice([-1, 0, 1])
    )
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        10.0,
        100.0,
        500.0,
        60000.0,
        9e4,
        9e4,
        9e4,
    ]
    return {
        "log_id": log_id,
        "logged_at": START_TIME + time_offset,
        "pod": _choose_with_bias(rng, "a", ["A", "b", ""]),
        "http_method": _choose_with_bias(rng, "POST", ["GET", ""]),
        "route": _choose_with_bias(rng, "/predict", [None, "none", "/ready", ""], 0.7),
        "status_code": _choose_with_bias(rng, 200, [400, 422, 499, 500, 503, 99, -1]),
        "duration_ms": _choose_with_bias(rng, rng.randrange(4000) / 8, edge_cases, 0.7),
        "request_bytes": _choose_with_bias(rng, rng.randrange(900), [None, -5, 2**40]),
        "response_bytes": _choose_with_bias(rng, rng.randrange(90), [None]),
    }


def _generate_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    model_specs = {
        "0.0.9": ("boosted", 2, TRANSACTION_TYPES[:3], 3, 2),
        "0.0.10": ("boosted", 4, TRANSACTION_TYPES, 2, 2),
        "0.1.0": ("boosted", 4, TRANSACTION_TYPES, 70, 4),
        "0.2.0": ("forest", 7, [*TRANSACTION_TYPES[:0:-1], ""], 4, 9),
    }
    artifacts, nodes = [], []
    for version, (kind, hour, types, num_trees, max_depth) in model_specs.items():
        artifacts.append(
            {
                "model_version": version,
                "model_kind": kind,
                "deployed_at": START_TIME + timedelta(hours=hour),
                "feature_names": list(MODEL_INPUTS),
                "type_categories": types,
            }
        )
        for tree_no in range(num_trees):
            tree = generate_tree(
                rng, tree_no, max_depth, low=0 if kind == "forest" else -64
            )
            nodes += [{"model_version": version, **node} for node in tree]
    rng.shuffle(nodes)
    return {"model_artifacts": artifacts, "model_nodes": nodes}
