"""Tests for rule-based quality filtering. The low-quality examples are synthetic."""

import random

import numpy as np

from tests.llm import brute_force
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    labels,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan, get_sample_data_dir
from txrisk.llm import queries
from txrisk.llm.labels import sample_labelled_documents
from txrisk.llm.quality_rules import (
    DecisionList,
    fit_decision_list,
    learn_quality_rules,
)


def test_base_counts_match_brute_force(spark):
    eight_gram = "a b c d e f g h"
    texts = [text for _, text, _ in make_edge_case_rows()]
    texts += [
        f"{eight_gram} x {eight_gram}",
        "w " * 8,
        "w " * 9,
        "é #\x1f<|>\n \n \nx\r\nx\nx\n",
    ]
    texts += [
        f"{eight_gram} {eight_gram} " + " ".join(map(str, range(n))) for n in (37, 38)
    ]
    for row in DecisionList().judge(documents(spark, list(enumerate(texts)))).collect():
        expected = brute_force.compute_base_counts(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept != row.base_failed


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 9))
    is_low_quality = (features[:, 0] > 0.9) | (features[:, 3] > 0.6) & (
        features[:, 5] <= 0.2
    )
    rules = fit_decision_list(
        features, is_low_quality ^ (rng.random(4000) < 0.02)
    ).rules
    conditions = [
        {(t.statistic, t.above, round(t.value, 1)) for t in rule} for rule in rules
    ]
    assert sorted(conditions, key=len) == [
        {(0, True, 0.9)},
        {(3, True, 0.6), (5, False, 0.2)},
    ]


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(0)
    assert (
        fit_decision_list(rng.random((2000, 9)), rng.random(2000) < 0.15)
        == DecisionList()
    )


def test_learned_rules_reject_unseen_low_quality_docs_and_preserve_columns(spark):
    rng = random.Random(0)
    transforms = [str.upper, lambda text: text.replace(" ", " ## "), str, str, str]
    rows = [
        (n, transforms[n % 5](generate_text(rng, rng.randint(30, 90))))
        for n in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    decision_list = learn_quality_rules(
        docs, labels(spark, [(n, int(n % 5 > 1)) for n in range(150)])
    )
    assert "'rule 2'" in decision_list.sql() and "'rule 3'" not in decision_list.sql()
    filtered_df = decision_list.filter(docs)
    assert filtered_df.collect() == docs.filter("doc_id % 5 > 1").collect()
    assert physical_plan(decision_list.filter(docs)).count("ArrowEvalPython") == 1


def test_falls_back_to_base_rules_when_a_class_is_missing(spark):
    docs = documents(spark, make_edge_case_rows())
    for label_rows in ([], [(3, 0), (4, 0)], [(3, 1), (4, None), (None, 0)]):
        assert learn_quality_rules(docs, labels(spark, label_rows)) == DecisionList()


def test_training_sample_respects_limit_and_excludes_conflicting_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, 7), (3, 0), (4, 1), (99, 1)]
    )
    sample_df = sample_labelled_documents(docs, labels_df, "quality", 10, seed=0)
    assert sorted(sample_df.select("doc_id", "label").collect()) == [
        (0, 1),
        (3, 0),
        (4, 1),
    ]
    assert sample_labelled_documents(docs, labels_df, "quality", 2, seed=0).count() == 2


def test_learned_rules_generalize_to_held_out_labels(spark):
    docs, labels_df = (
        queries.read(spark, get_sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    decision_list = learn_quality_rules(docs, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = docs.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    predictions_df = decision_list.judge(held_out_df).filter("NOT base_failed")
    pass_rates = dict(
        predictions_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_quality_rules_query_returns_every_document(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    rows = queries.quality_rules(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (
            row.asDict().items()
            >= brute_force.compute_base_counts(texts[row.doc_id]).items()
        )
        assert not (row.base_failed and row.kept)
