import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm import queries, substring_dedup
from txrisk.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from txrisk.llm.suffix_sort import build_suffix_arrays

SMALL_ALPHABET_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_STRATEGY | st.binary(), max_size=6))
def test_suffix_arrays_match_naive_sort(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start for start in sorted(range(len(text)), key=lambda s: text[s:])
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)), int)
    assert build_suffix_arrays(data, lengths).tolist() == expected


def collect_results(result_df):
    rows = result_df.orderBy("doc_id").collect()
    return [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]


@pytest.mark.parametrize(
    "length, bucket_pieces", [(100, 32), (100, 1), (24, 3), (8, 1000)]
)
def test_duplicate_substrings_match_brute_force(spark, length, bucket_pieces):
    rng = random.Random(length)
    passages = [
        generate_text(rng, word_count) for word_count in (8, 14, 16, 18, 40, 90)
    ]
    passages += ["ab" * 150, "\0" * 130, "x" * 99, "é" * 70]
    texts = [
        "".join(
            rng.choice([*passages, generate_text(rng, 9)])[rng.choice([0, 0, 3]) :]
            for _ in range(5)
        )
        for _ in range(70)
    ]
    texts += [texts[0], None, "", "y" * 60, "y" * 60]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    result_df = find_duplicate_substrings(documents(spark, rows), length, bucket_pieces)
    assert collect_results(result_df) == brute_force.find_repeated_bytes(texts, length)


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    rng = random.Random(1)
    union_all = substring_dedup.union_all
    captured_dfs = []
    monkeypatch.setattr(
        substring_dedup,
        "union_all",
        lambda dfs: captured_dfs.append(union_all(dfs)) or captured_dfs[0],
    )
    passage = generate_text(rng, 20)
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(300)
    ]
    result_df = find_duplicate_substrings(documents(spark, list(enumerate(texts))))
    assert collect_results(result_df) == brute_force.find_repeated_bytes(texts, 100)
    max_bucket_size = (
        captured_dfs[0].groupBy("anchor").count().groupBy().max("count").first()[0]
    )
    assert max_bucket_size <= substring_dedup.PIECES_PER_BUCKET


def test_finds_duplicates_across_chunks_of_long_text(spark):
    text = generate_text(random.Random(2), 30_000)
    texts = [text + text[120_000:140_000], text[131_000:131_200]]
    result_df = find_duplicate_substrings(documents(spark, list(enumerate(texts))))
    assert collect_results(result_df) == brute_force.find_repeated_bytes(texts, 100)


def test_dedup_drops_partial_utf8_characters_and_emptied_documents(spark):
    passage = "0123456789" + generate_text(random.Random(3), 30)
    rows = [
        (1, f"{passage}é!"),
        (2, f"Start {passage}è?"),
        (3, passage),
        (None, f"{passage} end"),
    ]
    deduplicated_df = remove_duplicate_substrings(documents(spark, rows)).select(
        "doc_id", "text", "n_chars"
    )
    expected = {
        (1, f"{passage}é!", len(passage) + 2),
        (2, "Start ?", 7),
        (None, " end", 4),
    }
    assert set(deduplicated_df.collect()) == expected


def test_preserves_other_columns_of_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()[:-1]))
    deduplicated_df = remove_duplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        docs_df.collect(), key=repr
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_duplicate_substrings(documents(spark, [])).count() == 0


def test_suffix_array_dedup_query_matches_brute_force(spark, sample):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    )
    expected = []
    reference_results = brute_force.find_repeated_bytes([text for _, text in rows], 100)
    for (doc_id, text), (spans, retained_bytes) in zip(rows, reference_results):
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert sorted(queries.suffix_array_dedup(spark, sample).collect()) == expected
