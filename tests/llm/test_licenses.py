"""License detection tests. The notices are paraphrased and name no real authors."""

import random
import re

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan
from txrisk.llm import queries
from txrisk.llm.licenses import train_license_model

# None of these appears in the classifier's training templates or hard negatives.
UNSEEN_NOTICES = {
    "Our code is made available under the MIT license; see the file.": "MIT",
    'Licensed under the Apache License,\nVersion 2.0 (the "License"); you may not use it': "Apache",
    "THIS PLUGIN IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2": "GPL",
    "Distributed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is under the GNU Affero General Public License v3.": "AGPL",
    "Photo by Somebody, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Content: CC BY-NC 4.0": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Copyright 2031 Example Ltd. All Rights Reserved": "proprietary",
    "She lost her license after the public hearing.": "unknown",
    "He studied software at MIT and now works on the Apache helicopter.": "unknown",
    "Sie kam mit dem Zug, version 2.0 of the timetable.": "unknown",
    "Licensed under the Imaginary Example License.": "unknown",
    "We reserved a table to talk about human rights.": "unknown",
}


@pytest.fixture(scope="module")
def license_model(spark):
    rng = random.Random(0)
    return train_license_model(
        documents(spark, [(n, generate_text(rng, 200)) for n in range(50)])
    )


def test_detects_paraphrased_notices_and_ignores_incidental_mentions(
    spark, license_model
):
    rng = random.Random(1)
    rows = [
        (n, f"{generate_text(rng, 90)}.\n{text}\n\n{generate_text(rng, 50)}")
        for n, text in enumerate(UNSEEN_NOTICES)
    ]
    results = sorted(license_model.scan(documents(spark, rows)).collect())
    assert dict(zip(UNSEEN_NOTICES, (row.family for row in results))) == UNSEEN_NOTICES


def test_prediction_requires_template_confirmation(spark, license_model):
    fragment = "Permission is hereby granted to any person obtaining a copy"
    docs = documents(spark, [(1, f"Hello.\n{fragment}")])
    (notice,) = license_model.find_notices(docs).collect()
    assert (notice.paragraph, notice.family, notice.confirmed) == (1, "MIT", False)
    assert license_model.scan(docs).first().family == "unknown"


def test_scan_returns_one_row_per_id_for_edge_cases(spark, license_model):
    footer = ".\nAll rights reserved.\nReleased under the GNU GPL."
    duplicate_row = (7, generate_text(random.Random(2), 30_000) + footer)
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), duplicate_row, duplicate_row])
    )
    rows = license_model.scan(docs).select("doc_id", "families", "n_notices").collect()
    expected = {doc_id: ([], 0) for doc_id, *_ in make_edge_case_rows()} | {
        7: (["GPL", "proprietary"], 2)
    }
    assert {row.doc_id: row[1:] for row in rows} == expected and len(rows) == len(
        expected
    )


def test_train_and_scan_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert train_license_model(empty_df).scan(empty_df).count() == 0


def test_license_query_finds_every_notice_without_python_udfs(spark, sample):
    result_df = queries.license_scan(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", physical_plan(result_df)
    )
    notice_pattern = re.compile("licensed under|released under|rights reserved", re.I)
    rows = read_table_rows(sample, "documents")
    expected = {row["doc_id"]: bool(notice_pattern.search(row["text"])) for row in rows}
    assert {
        row.doc_id: row.family != "unknown" for row in result_df.collect()
    } == expected
    assert any(expected.values())
