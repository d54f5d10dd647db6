"""Tests for the quality network and the toxicity model. The toxic examples are synthetic."""

import functools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    labels,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_data_dir,
)
from tests.support import mean_log_loss, pairwise_auc, get_sample_data_dir
from txrisk.llm import queries, toxicity
from txrisk.llm.labels import in_fold
from txrisk.llm.quality_network import (
    KERNEL_BYTES,
    QualityNetwork,
    compute_chunk_starts,
    extract_chunks,
    train_quality_network,
)
from txrisk.llm.tasks import BoundedCache
from txrisk.sources.tables import table_path

TRAINERS = [
    pytest.param(functools.partial(train_quality_network, steps=20), id="network"),
    pytest.param(
        functools.partial(toxicity.train_toxicity_model, rounds=2), id="trees"
    ),
]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    shapes = (weight.shape for weight in QualityNetwork.untrained(rng))
    return QualityNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))


@pytest.mark.parametrize("size", [5, 67, 68, 69, 132, 133, 250])
def test_chunks_cover_every_kernel_window(size):
    chunks = extract_chunks(bytes(range(size)), compute_chunk_starts(size)).tolist()
    windows = {
        tuple(chunk[i : i + KERNEL_BYTES])
        for chunk in chunks
        for i in range(len(chunk))
    }
    assert windows >= {
        tuple(range(i, i + KERNEL_BYTES)) for i in range(size - KERNEL_BYTES + 1)
    }


def test_end_of_long_text_affects_score(network):
    text = generate_text(random.Random(0), 5_000).encode()
    assert network.probability(text + b"####") != network.probability(text + b"word")


def test_gradients_match_finite_differences(network):
    texts = [b"", b"short", random.Random(0).randbytes(300)]
    labels = np.array([0, 1, 1])
    chunks = [extract_chunks(text, compute_chunk_starts(len(text))) for text in texts]
    gradients = network.gradient(
        np.concatenate(chunks), np.array(list(map(len, chunks))), labels
    )
    for name, weight, gradient in zip(network._fields, network, gradients):
        step = np.random.default_rng(1).normal(0, 1e-7, weight.shape)
        perturbed = (
            network._replace(**{name: weight + sign * step}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            mean_log_loss(list(map(net.probability, texts)), labels)
            for net in perturbed
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_toxicity_features_match_hand_computed_values():
    lexicon = toxicity.build_seed_lexicon(["Dolt"])
    flag_cache = BoundedCache(functools.partial(toxicity.word_marks, lexicon=lexicon))
    text = b"You d0lt! We all know that one IS a dolt"
    assert dict(
        zip(toxicity.FEATURES, toxicity.extract_features(text, flag_cache), strict=True)
    ) == {
        "given_density": 0.2,
        "broad_density": 0,
        "core_density": 0,
        "second_person_density": 0.1,
        "shouted_density": 0.1,
        "disguised_density": 0.1,
        "core_hits": 0,
        "aimed_share": 0.5,
        "capitals_rate": 4 / len(text),
        "punctuation_rate": 1 / len(text),
        "exclamation_rate": 1 / len(text),
    }
    assert set(toxicity.extract_features(b"", flag_cache)) == {0}


def test_word_marks_combines_flags_of_all_prefix_stems():
    stem_flags = {"blo": 1, "blorfs": 2, "blorfsni": 4, "grumph": 2}
    lexicon = toxicity.with_prefixes(stem_flags)
    for word in (
        full_word[:n]
        for full_word in ("blorfsniggle", "grumphs", "grumble")
        for n in range(13)
    ):
        expected = sum(
            flag for stem, flag in stem_flags.items() if word.startswith(stem)
        )
        assert toxicity.word_marks(word.encode(), lexicon) == expected


def test_learned_stem_matches_unseen_inflections_and_obfuscations(spark):
    rng = random.Random(0)

    def make_text(*toxic_words):
        return " ".join(
            part
            for word in (*toxic_words, "")
            for part in (generate_text(rng, 20), word)
        )

    toxic_words_by_doc = [
        [f"zugrak{generate_text(rng, 1)}" for _ in range(2) if n % 4 == 0]
        for n in range(120)
    ]
    rows = [(n, make_text(*words)) for n, words in enumerate(toxic_words_by_doc)]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(120)])
    model = toxicity.train_toxicity_model(documents(spark, rows), labels_df, rounds=3)
    unseen_texts = [
        make_text("Zugrakxx,", "ZUGRAKY"),
        make_text("zugr4kish", "z.u.g.r.a.k"),
        make_text("", ""),
    ]
    scored_df = model.score(documents(spark, list(enumerate(unseen_texts))))
    assert [round(row.score) for row in scored_df.collect()] == [1, 1, 0]


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    "known",
    [[], [(3, 1)], [(0, 0), (2, 0), (3, 1), (4, 1), (None, 1), (1, None)]],
    ids=len,
)
def test_scores_edge_case_rows_regardless_of_training_labels(spark, train, known):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = train(docs, labels(spark, known))
    rows = model.score(docs).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.features == "features" for row in rows)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "query, column, folds, fold, threshold",
    [
        (queries.quality_classifier, "quality", 4, 2, 0.7),
        (queries.toxicity_classifier, "toxic", 5, 0, 0.5),
    ],
)
def test_predicts_held_out_labels(spark, query, column, folds, fold, threshold):
    data_dir = get_sample_data_dir("sf0.1")
    # Garbled documents can still be labelled toxic even though no toxic words remain.
    label_rows = (
        r
        for r in read_table_rows(data_dir, "labels")
        if column == "quality" or r["quality"]
    )
    labels_by_id = {row["doc_id"]: row[column] for row in label_rows}
    rows = query(spark, data_dir).collect()
    assert len(rows) == pq.read_metadata(table_path(data_dir, "documents")).num_rows
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)

    held_out = (row for row in rows if row.held_out and row.doc_id in labels_by_id)
    eval_rows = [
        (row.score, row.predicted, labels_by_id[row.doc_id]) for row in held_out
    ]
    scores, predicted, actual = np.array(eval_rows).T
    assert pairwise_auc(scores, actual) > 0.98
    assert predicted[actual == 1].mean() > 0.95 and predicted[actual == 0].mean() < 0.05


@pytest.mark.parametrize(
    "query, trainer, held_out",
    [
        (queries.quality_classifier, "train_quality_network", (4, 2)),
        (queries.toxicity_classifier, "train_toxicity_model", (5, 0)),
    ],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample, tmp_path, monkeypatch, query, trainer, held_out
):
    monkeypatch.setattr(queries, trainer, TRAINERS["toxic" in trainer].values[0])
    flip_mask = in_fold(*held_out).cast("int")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")
    }
    modified_dir = write_data_dir(
        tmp_path,
        documents=queries.read(spark, sample, "documents")
        .select("doc_id", "text")
        .orderBy("text"),
        labels=queries.read(spark, sample, "labels").withColumns(flipped_labels),
    )
    assert sorted(query(spark, modified_dir).collect()) == sorted(
        query(spark, sample).collect()
    )
