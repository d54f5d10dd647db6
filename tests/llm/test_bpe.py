import hashlib
import random
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.bpe import (
    Codec,
    decode_ids,
    encode_texts,
    bisect_text,
    get_tokenizer_path,
)

# Fragments whose normalization, pre-tokenization or BPE merges depend on adjacent text.
TEXT_FRAGMENTS = [
    *"ae1'.Σİ漢 \n ̖́각\U0001f600",
    *("'s", "'ll", "the", "ing", "ab", "!'", "<|endoftext|>", "<|end", "oftext|>"),
]
RUN_STRATEGY = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 90, 333])
)
TEXT_STRATEGY = st.lists(RUN_STRATEGY, max_size=30).map(
    lambda runs: "".join(text * n for text, n in runs)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return Codec(Path(path).read_text(encoding="utf-8"))


def encode_unchunked(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(text=TEXT_STRATEGY, leaf_chars=st.sampled_from([5, 100, 700]))
@example(text="a" + "̖" * 900 + "́" * 900, leaf_chars=100)
@example(text="b" + "a" * 3001, leaf_chars=700)
def test_chunked_encoding_matches_unchunked_encoding(codec, text, leaf_chars):
    leaves = [(leaf, codec.encode(leaf)) for leaf in bisect_text(text, leaf_chars)]
    merged_text, ids = codec.concatenate(leaves)
    assert merged_text == text
    assert ids.tolist() == encode_unchunked(codec.tokenizer, text)


def test_concatenating_mid_word_reencodes_only_a_small_window(codec, monkeypatch):
    text = "".join(random.Random(0).choices("etaoinshrd", k=40_000))
    leaves = [(leaf, codec.encode(leaf)) for leaf in bisect_text(text, 5_000)]
    original_encode, windows = codec.encode, []
    monkeypatch.setattr(
        codec,
        "encode",
        lambda window: windows.append(window) or original_encode(window),
    )
    assert codec.concatenate(leaves)[1].tolist() == encode_unchunked(
        codec.tokenizer, text
    )
    assert max(map(len, windows)) <= 256


def test_encodes_and_decodes_edge_case_rows(spark, path, codec):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = decode_ids(encode_texts(docs, path, leaf_chars=300), path).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert row.ids == encode_unchunked(codec.tokenizer, row.text)
        assert row.decoded == codec.tokenizer.decode(row.ids, skip_special_tokens=False)
        assert codec.by_word or row.decoded == (row.text or "")
        assert (row.tree, row.result) == ("tree", "result")


def test_tokenizing_empty_table_returns_no_rows(spark):
    assert queries.tokenize_documents(documents(spark, [])).collect() == []


def test_round_trip_query_matches_reference_for_every_document(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = []
    for row in read_table_rows(sample, "documents"):
        ids = encode_unchunked(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == sorted(expected)
