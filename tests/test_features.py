import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import assert_same_rows, create_df, physical_plan
from txrisk.operators import features
from txrisk.operators.activity import aggregate_hourly_totals
from txrisk.operators.arrival import features_on_arrival
from txrisk.operators.ordered import CHUNK_ROWS_SETTING
from txrisk.plans.features import order_account_history
from txrisk.schema import NUMERIC_INPUTS
from txrisk.sources.tables import read_table

# Input: tx_id, step, account, amount. Expected: 2h and 6h counts, 2h max and mean, 6h sum, hours
# since the last transaction and prior transaction count.
WORKED_EXAMPLE = [
    (1, 1, "A", 100.0, 1, 1, 100.0, 100.0, 100.0, -1.0, 0),
    (3, 1, "A", 300.0, 2, 2, 300.0, 200.0, 400.0, 0.0, 1),
    (4, 2, "A", 50.0, 3, 3, 300.0, 150.0, 450.0, 1.0, 2),
    (5, 3, "A", 10.0, 2, 4, 50.0, 30.0, 460.0, 1.0, 3),
    (6, 7, "A", 9000.0, 1, 3, 9000.0, 9000.0, 9060.0, 4.0, 4),
    (2, 1, "B", 0.0, 1, 1, 0.0, 0.0, 0.0, -1.0, 0),
    (8, 4, "B", None, 0, 1, None, None, 0.0, 3.0, 1),
    (9, 5, "B", 20.0, 1, 2, 20.0, 20.0, 20.0, 1.0, 2),
    (7, 20, "B", 40.0, 1, 1, 40.0, 40.0, 40.0, 15.0, 3),
    (10, 9, "C", 500.0, 1, 1, 500.0, 500.0, 500.0, -1.0, 0),
]

HISTORY_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 9) | st.sampled_from([-(2**31), 2**31 - 1]),
        st.sampled_from("AAB"),
        st.none() | st.integers(-3, 50).map(float),
    ),
    min_size=12,
    max_size=40,
)
few_examples = hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def make_transaction(tx_id, step, account, amount, **extra_fields):
    return {
        "tx_id": tx_id,
        "step": step,
        "name_orig": account,
        "amount": amount,
        **extra_fields,
    }


def compute_expected_inputs(row, prior_rows):
    def get_window_amounts(hours):
        window_rows = [
            tx for tx in [*prior_rows, row] if tx["step"] > row["step"] - hours
        ]
        return [tx["amount"] for tx in window_rows if tx["amount"] is not None]

    amounts_2h = get_window_amounts(2)
    amounts_6h = get_window_amounts(6)
    amount = row["amount"]
    return {
        "tx_id": row["tx_id"],
        "amount": amount,
        "amount_log": (
            math.log1p(amount) if amount is not None and amount > -1 else None
        ),
        "tx_count_2h": len(amounts_2h),
        "tx_count_6h": len(amounts_6h),
        "tx_avg_amt_2h": sum(amounts_2h) / len(amounts_2h) if amounts_2h else None,
        "tx_sum_amt_6h": sum(amounts_6h) if amounts_6h else None,
        "tx_max_amt_2h": max(amounts_2h, default=None),
        "hours_since_last_tx": float(
            min((row["step"] - tx["step"] for tx in prior_rows), default=-1)
        ),
        "tx_count_so_far": len(prior_rows),
        "is_returning_user": int(bool(prior_rows)),
    }


def compute_expected_features(rows, precedes):
    def get_prior_rows(current):
        return [
            tx
            for tx in rows
            if tx["name_orig"] == current["name_orig"] and precedes(tx, current)
        ]

    return [compute_expected_inputs(row, get_prior_rows(row)) for row in rows]


def test_temporal_features_match_worked_example(spark):
    history_df = create_df(
        spark, "account_txns", [make_transaction(*row[:4]) for row in WORKED_EXAMPLE]
    )
    actual_df = features.temporal_features(history_df).select(
        *(
            "tx_id",
            "step",
            "name_orig",
            "amount",
            "tx_count_2h",
            "tx_count_6h",
            "tx_max_amt_2h",
        ),
        *("tx_avg_amt_2h", "tx_sum_amt_6h", "hours_since_last_tx", "tx_count_so_far"),
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(WORKED_EXAMPLE)


@few_examples
@given(history=HISTORY_STRATEGY, piece_rows=st.sampled_from([1, 4, 1000]))
def test_temporal_features_match_reference_implementation(
    spark, settings, history, piece_rows
):
    rows = [make_transaction(tx_id, *values) for tx_id, values in enumerate(history)]
    expected = compute_expected_features(
        rows, lambda b, a: (b["step"], b["tx_id"]) < (a["step"], a["tx_id"])
    )
    with settings({CHUNK_ROWS_SETTING: piece_rows}):
        actual_df = features.temporal_features(
            create_df(spark, "account_txns", rows).repartition(3)
        )
    assert_same_rows(actual_df.select("tx_id", *NUMERIC_INPUTS), expected)


@few_examples
@given(history=HISTORY_STRATEGY, piece_rows=st.sampled_from([1, 4, 1000]))
def test_features_on_arrival_exclude_later_arrivals(
    spark, settings, history, piece_rows
):
    rows = [make_transaction(tx_id, *values) for tx_id, values in enumerate(history)]
    expected = compute_expected_features(
        rows, lambda b, a: b["step"] <= a["step"] and b["tx_id"] < a["tx_id"]
    )
    prior_totals_df = aggregate_hourly_totals(
        create_df(spark, "account_txns", rows[:6])
    )
    with settings({CHUNK_ROWS_SETTING: piece_rows}):
        actual_df = features_on_arrival(
            create_df(spark, "account_txns", rows[6:]), prior_totals_df
        )
    assert_same_rows(actual_df.select("tx_id", *NUMERIC_INPUTS), expected[6:])


def test_temporal_features_do_not_leak_future_rows(spark, odd):
    history_df = read_table(spark, odd, "account_txns")
    assert_same_rows(
        features.temporal_features(history_df).where("step <= 60"),
        features.temporal_features(history_df.where("step <= 60")),
    )


def test_rolling_sum_is_exact_after_large_amount_leaves_window(spark):
    rows = [
        make_transaction(1, 1, "A", 1e30),
        make_transaction(2, 7, "A", 0.25),
        make_transaction(3, 8, "A", 0.5),
    ]
    actual_df = features.temporal_features(create_df(spark, "account_txns", rows))
    assert actual_df.where("tx_id = 3").first().tx_sum_amt_6h == 0.75


def test_small_accounts_use_one_shuffle_one_sort_and_no_python_udfs(spark, sample):
    plan = physical_plan(
        features.temporal_features(read_table(spark, sample, "account_txns"))
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_skewed_account_hour_is_split_across_partitions(spark, settings):
    skewed_df = spark.sql(
        "SELECT id tx_id, 5 step, 'A' name_orig, 1d amount FROM range(40000)"
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 8,
    }
    with settings({CHUNK_ROWS_SETTING: 1000, **shuffle_conf}):
        actual_df = features.temporal_features(skewed_df).withColumn(
            "task", F.spark_partition_id()
        )
        actual_df = features.downcast_types(actual_df).toPandas()
    assert actual_df.task.value_counts().max() < len(actual_df) / 3
    assert (actual_df.tx_count_so_far == actual_df.tx_id).all()
    assert (actual_df.overflowed == (actual_df.tx_id >= 32_767)).all()
    assert (actual_df.tx_count_2h.isna() == actual_df.overflowed).all()


def test_downcast_returns_null_on_float_overflow(spark):
    downcast_df = features.downcast_types(
        spark.sql("SELECT explode(array(1e39, 1e38, null)) AS amount")
    )
    assert [(row.amount is None, row.overflowed) for row in downcast_df.collect()] == [
        (True, True),
        (False, False),
        (True, False),
    ]


def test_one_hour_window_includes_only_current_hour(spark):
    history_df = create_df(
        spark,
        "account_txns",
        [make_transaction(*row[:4]) for row in WORKED_EXAMPLE[:3]],
    )
    actual_rows = features.window_features(history_df, [1]).orderBy("tx_id").collect()
    assert [row.tx_sum_amt_1h for row in actual_rows] == [100, 400, 50]
    with pytest.raises(ValueError, match="at least one hour"):
        features.window_features(history_df, [0])


def test_ordered_history_is_sorted_across_part_files(spark, odd, small_pieces, output):
    row_count = order_account_history(spark, odd, output).count()
    part_files = sorted(Path(output, "ordered_history").glob("part-*"))
    assert len(part_files) > 5
    positions = [
        n
        for path in part_files
        for n in pq.read_table(path)["sort_position"].to_pylist()
    ]
    assert positions == [*range(row_count)]


def test_features_from_state_rejects_transactions_older_than_state(spark):
    prior_rows = [make_transaction(1, 5, "A", 10.0), make_transaction(2, 9, "A", 30.0)]
    history_df = create_df(spark, "account_txns", prior_rows)
    incoming_rows = [
        make_transaction(*row)
        for row in [(3, 9, "A", 2.0), (4, 8, "A", 0.0), (5, 1, "B", 7.0)]
    ]
    actual_df = features.features_from_state(
        features.account_state(history_df),
        create_df(spark, "account_txns", incoming_rows),
    )
    columns = ["tx_id", "amount", "tx_sum_amt_6h", "tx_count_so_far", "reject_reason"]
    assert sorted(actual_df.select(columns).collect()) == [
        (3, 2.0, 42.0, 2, None),
        (4, 0.0, None, None, "before_account_state"),
        (5, 7.0, 7.0, 0, None),
    ]


def test_temporal_features_support_composite_arrival_key(spark, small_pieces):
    history_df = create_df(
        spark, "account_txns", odd_tables.transactions(random.Random(1), 200)
    )
    keyed_df = history_df.selectExpr(
        "*", "floor(tx_id / 1e9) AS file_id", "pmod(tx_id, 1e9) AS line_no"
    )
    actual_df = features.temporal_features(keyed_df, ["file_id", "line_no"]).drop(
        "file_id", "line_no"
    )
    assert_same_rows(actual_df, features.temporal_features(history_df))
