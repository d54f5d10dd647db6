import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import split_words
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.mixing import (
    Recipe,
    allocate_capped_shares,
    mix_sources,
    build_mixed_documents,
    allocate_sainte_lague,
)

RECIPE = replace(queries.RECIPE, block_words=10, shards=4)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = rng.choices(["big", "Z", "é", None], [6, 2, 1, 2], k=150) + ["tiny"]
    word_counts = [*(rng.randint(0, 80) for _ in range(150)), 3]
    return [
        (n, generate_text(rng, word_counts[n]), source)
        for n, source in enumerate(sources)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 40)), max_size=7),
    st.integers(0, 120),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, total_seats):
    quotients = [
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seat in range(cap if votes else 0)
    ]
    expected_seats = Counter(party for _, party in sorted(quotients)[:total_seats])
    seats = allocate_sainte_lague(
        [votes for votes, _ in parties], total_seats, [cap for _, cap in parties]
    )
    assert seats == [expected_seats[party] for party in range(len(parties))]


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(Fraction(120), [3, 1, 2, 0], [10, 1000, 50, 9]) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_capped_shares(Fraction(120), [3, 1], [10, 20]) == [10, 20]


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, {}
    while True:
        remaining = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight for source in sources
        } | capped
        if not (
            newly_capped := {
                s: 2 * source_sizes[s]
                for s in sources
                if targets[s] > 2 * source_sizes[s]
            }
        ):
            return targets
        capped |= newly_capped


def assert_follows_recipe(mixed_rows, input_rows, block_words):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    for row in mixed_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= block_words
        for source, target in targets.items()
    )


def test_shards_contain_whole_blocks_in_target_proportions(spark, corpus):
    mixed_rows = mix_sources(documents(spark, corpus), RECIPE).collect()
    assert_follows_recipe(mixed_rows, corpus, RECIPE.block_words)
    shard_words_by_source = defaultdict(Counter)
    for row in mixed_rows:
        for excerpt in row.excerpts:
            assert (
                0 <= excerpt.first_word < excerpt.first_word + excerpt.words <= row.size
            )
            shard_words_by_source[row.source, row.target][
                excerpt.shard
            ] += excerpt.words
    for (_, target), shard_words in shard_words_by_source.items():
        assert sum(count % 10 > 0 for count in shard_words.values()) <= 1
        assert all(abs(shard_words[shard] - target / 4) <= 20 for shard in range(4))


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, corpus, request):
    def collect_mix(rows, recipe):
        mixed_df = mix_sources(documents(spark, rows), recipe)
        return sorted(mixed_df.select("doc_id", "excerpts").collect())

    baseline = collect_mix(corpus, RECIPE)
    with request.getfixturevalue("settings")({"spark.sql.shuffle.partitions": 11}):
        assert collect_mix(corpus[::-1], RECIPE) == baseline
    assert collect_mix(corpus, replace(RECIPE, seed=1)) != baseline


def test_mixed_documents_contain_exactly_the_sampled_words(spark, corpus):
    docs = with_conflicting_columns(documents(spark, corpus))
    rows = build_mixed_documents(docs, RECIPE).collect()
    word_counts = Counter()
    for row in rows:
        assert row.text in corpus[row.doc_id][1] and row.n_chars == len(row.text)
        assert list(row.asDict()) == docs.columns and (row.size, row.copy) == (
            "size",
            "copy",
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        dict(mix_sources(docs, RECIPE).select("doc_id", "taken").collect())
    )
    assert sum(row.text != corpus[row.doc_id][1] for row in rows) <= 2 * 5
    assert max(Counter(row.doc_id for row in rows).values()) == 2


def test_named_weights_exclude_unlisted_sources(spark, corpus):
    mixed_df = build_mixed_documents(
        documents(spark, corpus), Recipe({"Z": 1, None: 1}, volume=0.1)
    )
    assert {row.source for row in mixed_df.collect()} == {"Z", None}


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), make_edge_case_rows()[:3], []], ids=len
)
def test_mixing_handles_edge_case_and_empty_tables(spark, rows):
    assert_follows_recipe(
        mix_sources(documents(spark, rows), RECIPE).collect(), rows, 10
    )


def test_source_mix_query_returns_every_document(spark, sample):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample, "documents")
    ]
    mixed_rows = queries.source_mix(spark, sample).collect()
    assert_follows_recipe(mixed_rows, rows, queries.RECIPE.block_words)
