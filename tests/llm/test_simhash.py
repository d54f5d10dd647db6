import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.components import connected_components
from txrisk.llm.simhash import (
    fingerprint,
    link_fingerprints,
    find_near_duplicates,
    remove_near_duplicates,
)
from txrisk.sources.tables import create_literal_df


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_fingerprints_match_reference_simhash(spark):
    texts = ["One", "ONE two\x0bthree", "É é a b c", "a b c d e", "a b a b a b a b c"]
    texts += [text for _, text, _ in make_edge_case_rows()] + [
        generate_text(random.Random(0), 40_000)
    ]
    actual = documents(spark, list(enumerate(texts))).select(fingerprint()).collect()
    assert [value % 2**64 for (value,) in actual] == list(
        map(brute_force.simhash, texts)
    )


@pytest.mark.parametrize(
    "radius, bucket_variants", [(4, 2**20), (4, 12), (3, 2**20), (1, 64), (0, 8)]
)
def test_linked_components_match_pairwise_comparison(spark, radius, bucket_variants):
    rng, values = random.Random(radius), {0, 2**64 - 1, 2**63, 0b1111, 0b11111 << 59}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    values |= {0xABCDEF << 20 ^ 1 << bit for bit in range(0, 64, 3)}
    fingerprints = {to_signed_int64(value): value for value in values}

    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    edges = link_fingerprints(fingerprints_df, radius, bucket_variants).collect()
    assert all(edge.root < edge.node for edge in edges)
    expected = brute_force.hamming_components(fingerprints, radius)
    assert brute_force.find_component_roots(fingerprints, edges) == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (-5, -7),
    ]
    edges_df = create_literal_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    roots = brute_force.find_component_roots(
        {node for pair in pairs for node in pair}, pairs
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


def test_assigns_components_to_edge_case_rows(spark):
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (3, 3),
        (4, 4),
        (4, 4),
        (None, None),
        (None, 0),
    ]
    expected += [(-(2**63), -(2**63)), (2**63 - 1, 2**63 - 1)]
    actual = map(tuple, result_df.select("doc_id", "component_id").collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(random.Random(5), 2_000)
    duplicates = [
        (None, text),
        (12, text + " more"),
        (11, text.replace("an", "AN")),
        (13, text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicates)
    )
    deduplicated = remove_near_duplicates(docs_df).collect()
    expected_ids = [0, 3, 4, 4, None, -(2**63), 2**63 - 1, 11]
    assert sorted((row.doc_id for row in deduplicated), key=repr) == sorted(
        expected_ids, key=repr
    )
    assert set(deduplicated) <= set(docs_df.collect())


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_simhash_dedup_query_matches_brute_force(spark, sample):
    fingerprints = {
        r["doc_id"]: brute_force.simhash(r["text"])
        for r in read_table_rows(sample, "documents")
    }
    components = brute_force.hamming_components(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.simhash_dedup(spark, sample).collect()) == sorted(expected)
