"""Tests for the quality and language models, using held-out data and brute-force sums over all segmentations."""

import random
import re
import zlib
from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from mashtun.llm import quality, queries
from mashtun.llm.blocked_lattice import BLOCK_BYTES, BlockedWord
from mashtun.llm.language import (
    Model,
    identify_language,
    log_likelihoods,
    train_language_model,
)
from mashtun.llm.lattice import (
    build_lattice,
    expected_uses,
    forward,
    split_independent_chunks,
    build_piece_trie,
)
from mashtun.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_prose,
    random_texts,
    read_rows,
    table,
    with_clashing_columns,
    write_tables,
)

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbb",
    "é".encode(),
]
WORDS = ["a", "abab", "ababab", "bbbb", "éa", "baébb", "c"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = (
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    )
    return (
        [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in enumerate_segmentations(word[len(piece) :])
        ]
        if word
        else [[]]
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = build_lattice(pa.array(WORDS), build_piece_trie(PIECES))
    weights = np.arange(1, len(WORDS) + 1)
    likelihoods = np.zeros((len(WORDS), 2))
    expected_counts = np.zeros(len(PIECES))
    for i, word in enumerate(WORDS):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(word.encode())
        ]
        likelihoods[i] = sum(probability for _, probability in paths)
        for path, probability in paths:
            np.add.at(
                expected_counts, path, weights[i] * probability[0] / likelihoods[i, 0]
            )
    assert np.allclose(
        forward(lattice, np.log(probabilities))[lattice.last], np.log(likelihoods)
    )
    assert np.allclose(
        expected_uses(lattice, np.log(probabilities[:, 0]), weights), expected_counts
    )


def reference_log_likelihood(word: bytes, log_probabilities: np.ndarray) -> np.ndarray:
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(PIECES)}
    log_alpha = [np.zeros(2)]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(end - 4, 0), end)
            if word[start:end] in piece_ids
        )
        log_alpha.append(
            np.logaddexp.reduce(
                [
                    log_alpha[i] + log_probabilities[piece_ids[word[i:end]]]
                    for i in starts
                ]
            )
        )
    return log_alpha[-1]


@pytest.fixture(scope="module")
def small_model() -> Model:
    probabilities = np.random.default_rng(0).dirichlet(np.full(len(PIECES), 50), 2).T
    return Model(
        ["x", "y"], np.log([0.4, 0.6]), np.log(probabilities), build_piece_trie(PIECES)
    )


def test_chunking_long_words_preserves_log_likelihood(small_model, monkeypatch):
    monkeypatch.setattr("mashtun.llm.lattice._SEARCH_BYTES", 333)
    words = [
        "".join(random.Random(0).choices("aaabbbbé", k=9000)),
        "a",
        "b" * 700,
        "ab" * 3000 + "é" + "b" * 5000,
    ]
    chunks, bounds = split_independent_chunks(pa.array(words), small_model.trie)
    assert "".join(chunks.to_pylist()) == "".join(words) and np.diff(bounds)[0] > 60
    expected = [
        reference_log_likelihood(word.encode(), small_model.log_probabilities)
        for word in words
    ]
    assert np.allclose(
        log_likelihoods(pa.array(words), small_model), expected, rtol=1e-12
    )


@pytest.mark.parametrize(
    "length", [1, 3, BLOCK_BYTES, BLOCK_BYTES + 1, 7 * BLOCK_BYTES + 2]
)
def test_blocked_lattice_matches_whole_word_likelihood_and_expected_counts(
    small_model, length
):
    log_probabilities = small_model.log_probabilities
    trie = small_model.trie
    for word in (
        b"b" * length,
        b"c" * length,
        bytes(random.Random(length).choices(b"abb", k=length)),
    ):
        blocked = BlockedWord(word, trie, batch_bytes=3 * BLOCK_BYTES)
        expected_counts = expected_uses(
            build_lattice(pa.array([word]), trie), log_probabilities[:, 0], np.ones(1)
        )
        assert blocked.log_likelihood(log_probabilities) == pytest.approx(
            reference_log_likelihood(word, log_probabilities)
        )
        assert blocked.expected_uses(log_probabilities[:, 0]) == pytest.approx(
            expected_counts
        )


def test_language_model_trains_and_predicts_on_long_unsplittable_words(spark):
    train_df = table(
        spark, "documents", [(0, "a" * 300_000, "aa"), (1, "ha" * 150_000, "ha")]
    )
    model = train_language_model(
        train_df, tokenizer_file(queries.MULTILINGUAL_RANKS), iterations=1
    )
    rows = collect_sorted(
        identify_language(documents(spark, ["ha" * 500_000, "a" * 1_000_000]), model)
    )
    assert [row["lang_pred"] for row in rows] == ["ha", "aa"]


def test_language_scores_match_forward_algorithm_posteriors(spark, small_model):
    texts = [f"a{text}" for text in random_texts(100, [*"abBé ,1", "ab"])]
    for row, text in zip(
        collect_sorted(identify_language(documents(spark, texts), small_model)),
        texts,
        strict=True,
    ):
        words = (f" {word}".encode() for word in re.findall("[abé]+", text.lower()))
        log_joint = small_model.log_priors + sum(
            reference_log_likelihood(w, small_model.log_probabilities) for w in words
        )
        assert row["lang_pred"] == "xy"[log_joint.argmax()]
        assert row["score"] == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp(*log_joint))
        )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.language_id])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, query):
    def compute_scores(flip_held_out: bool) -> list[float]:
        labels = [
            i % 2 ^ (flip_held_out and zlib.crc32(str(i).encode()) % 4 == 2)
            for i in range(60)
        ]
        docs = [
            (i, random_prose(random.Random(i), 3), "xy"[label])
            for i, label in enumerate(labels)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("labelled"),
            documents=docs,
            labels=enumerate(labels),
        )
        return [row["score"] for row in collect_sorted(query(spark, data_dir))]

    assert compute_scores(True) == pytest.approx(compute_scores(False), abs=1e-9)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out = queries.language_id(spark, sample_dir).filter("held_out").collect()
    match_counts = Counter(row.lang_pred == true_labels[row.doc_id] for row in held_out)
    assert match_counts[True] > 0.97 * match_counts.total() > 100


def test_language_id_handles_edge_cases_and_ties(spark):
    train_rows = [
        (0, "Привет, мир", "ru"),
        (1, "hello you", "en"),
        (2, "hello you", "eo"),
        (3, "x", None),
    ]
    model = train_language_model(
        table(spark, "documents", train_rows),
        tokenizer_file(queries.MULTILINGUAL_RANKS),
    )
    texts = [None, "", "123 🍺 — !", "ПРИВЕТ", "Hello", *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        identify_language(with_clashing_columns(documents(spark, texts)), model)
    )
    assert [row["lang_pred"] for row in rows[:5]] == ["und", "und", "und", "ru", "en"]
    assert [round(row["score"], 2) for row in rows[:5]] == [0, 0, 0, 1, 0.5]
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_quality_classifier_recall_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    held_out = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return training documents and labels: 1 for synthetic prose, 0 for a single repeated word."""
    rng = random.Random(0)
    texts = [
        random_prose(rng, 60) if doc_id % 2 else f"{random_prose(rng, 1)} " * 60
        for doc_id in range(200)
    ]
    return documents(spark, texts), table(
        spark, "labels", ((doc_id, doc_id % 2) for doc_id in range(200))
    )


def reference_quality_score(text: str | None, model: quality.Model) -> float:
    """Compute the softmax score from the text's mean feature embedding, enumerating each feature explicitly."""
    settings = model.settings
    multiplier = 0x9E3779B97F4A7C15
    polynomial_hash = lambda *values: reduce(
        lambda acc, x: acc * multiplier + x, values
    )
    words = re.findall(r"[^\x00 \t\n\v\f\r]+", text or "")
    hashes = [xxhash.xxh64_intdigest(word.encode()) for word in words]
    features = hashes + [polynomial_hash(*pair) for pair in pairwise(hashes)]
    for padded in (f" {word} " for word in words):
        for n in settings.character_ngrams:
            features += [
                polynomial_hash(n, *map(ord, padded[i : i + n]))
                for i in range(len(padded) - n + 1)
            ]
    for distance in range(1, settings.repeat_reach + 1):
        features += [
            distance
            for word, later_word in zip(words, words[distance:])
            if word == later_word
        ]
    buckets = [
        (feature * multiplier % 2**64) >> (64 - settings.bucket_bits)
        for feature in features
    ]
    mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=np.float64) / max(
        len(buckets), 1
    )
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_detects_repetition_of_unseen_words_and_matches_reference_softmax(
    spark, examples
):
    model = quality.train_classifier(*examples)
    texts = [
        "zzyx " * 50,
        random_prose(random.Random(1), 80),
        *EDGE_CASE_TEXTS,
        *random_texts(100, [*"abé🍺 \n", " ab "]),
    ]
    rows = collect_sorted(
        quality.score_texts(with_clashing_columns(documents(spark, texts)), model)
    )
    assert [row["predicted"] for row in rows[:2]] == [0, 1]
    assert [row["score"] for row in rows] == pytest.approx(
        [reference_quality_score(t, model) for t in texts], abs=1e-5
    )
    for row, (buckets, weights) in zip(
        rows,
        quality._iter_feature_bags(
            pa.array(text or "" for text in texts), model.settings
        ),
    ):
        exp_logits = np.exp(
            weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        assert row["score"] == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    settings = quality.Settings(sample_rows=50)
    models = [
        quality.train_classifier(docs_df.repartition(n), labels_df, settings=settings)
        for n in (1, 7)
    ]
    assert np.array_equal(models[0].embeddings, models[1].embeddings)
    assert models[0].examples == 50
    assert (
        quality.train_classifier(
            docs_df.union(docs_df), labels_df.union(labels_df)
        ).examples
        == 200
    )
    assert (
        0
        < quality.train_classifier(
            docs_df, labels_df, settings=quality.Settings(sample_bytes=3000)
        ).examples
        < 20
    )


def test_empty_training_set_gives_neutral_scores_and_drops_no_rows(spark, examples):
    docs_df, labels_df = examples
    model = quality.train_classifier(docs_df, labels_df.limit(0))
    assert {row.score for row in quality.score_texts(docs_df, model).collect()} == {0.5}
    assert quality.drop_rejected(docs_df, model).count() == docs_df.count()
