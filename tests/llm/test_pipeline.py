"""End-to-end pipeline tests with synthetic low-quality text, duplicates and repeated passages."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.brute_force import split_words
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
    write_data_dir,
)
from txrisk.llm import queries
from txrisk.llm.bpe import get_tokenizer_path
from txrisk.llm.shuffles import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        n: generate_text(rng, 1_500 if n == 0 else rng.randint(60, 200))
        for n in range(40)
    }
    low_quality = {
        n: generate_text(rng, 80).replace(" ", " | ") for n in range(40, 60)
    } | {60: "too short"}
    duplicates = {61: clean[1], 62: clean[0] + " again"}
    unique_text = "Q" + generate_text(rng, 200) + "Q"
    overlapping = {63: unique_text + clean[2][:250] + "Z"}
    rows = [
        (n, text, "ab"[n % 2])
        for n, text in (clean | low_quality | duplicates | overlapping).items()
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(n, int(n in clean)) for n in range(55)])
    data_dir = write_data_dir(tmp_path, documents=docs, labels=labels_df)

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs[name] = sorted(docs.collect())

    def get_stage_texts(name):
        return [(row.doc_id, row.text) for row in stage_outputs[name]]

    assert get_stage_texts("quality_rules") == sorted(
        (clean | duplicates | overlapping).items()
    )
    assert get_stage_texts("simhash_dedup") == sorted((clean | overlapping).items())
    assert get_stage_texts("suffix_array_dedup") == sorted(
        (clean | {63: unique_text + "Z"}).items()
    )
    words_before_mix, words_after_mix = (
        sum(len(split_words(text)) for _, text in get_stage_texts(name))
        for name in ("suffix_array_dedup", "source_mix")
    )
    assert words_after_mix == pytest.approx(
        1.5 * words_before_mix, abs=queries.RECIPE.block_words
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in get_stage_texts("source_mix")
    ]
    assert sorted(
        (row.doc_id, row.ids) for row in stage_outputs["bpe_round_trip"]
    ) == sorted(expected)


@pytest.mark.parametrize(
    "rows, kept",
    [(make_edge_case_rows(), {3, 4, None, -(2**63)}), ([], set())],
    ids=["awkward", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows, kept):
    docs = with_conflicting_columns(documents(spark, rows))
    data_dir = write_data_dir(tmp_path, documents=docs, labels=labels(spark, []))
    assert {
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, data_dir).collect()
    } == kept
