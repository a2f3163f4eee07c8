"""Language identification with one unigram model per language over a fixed, public vocabulary of subword pieces.

The forward algorithm computes a text's probability under a language by summing over all segmentations into pieces.
Training uses expectation maximization over the same sums (Kudo, ACL 2018): Spark counts the words in all labeled
texts once, and each iteration converts those word counts into expected piece counts.

Texts are split into lowercase words, each prefixed with a space. No piece spans two words, so a text's probability
is the product of its word probabilities, and a word that is repeated within a batch is scored only once.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mashtun.llm.arrays import (
    BATCH_BYTES,
    rebatch_by_bytes,
    balanced_slices,
    byte_lengths,
    distinct,
    parent_indices,
    split_words,
    segment_sums,
    build_translation_table,
)
from mashtun.llm.blocked_lattice import BlockedWord
from mashtun.llm.columns import quoted_col, sanitize_text, with_struct_fields
from mashtun.llm.lattice import (
    Lattice,
    PieceTrie,
    build_lattice,
    expected_uses,
    forward,
    split_independent_chunks,
    build_piece_trie,
)
from mashtun.llm.vocabularies import read_ranks
from mashtun.sources.scratch import Scratch

UNDETERMINED = "und"
# The model stores one value per language and piece, and is broadcast. Training fails if it would exceed this size.
MAX_MODEL_BYTES = 256 << 20

_ALPHABET = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalpha()), lower=True
)
_LATTICE_CELLS = 1 << 20
# Longer chunks are processed in blocks, which gives the same result in bounded memory.
_MAX_SWEEP_BYTES = 1 << 12


class Model(NamedTuple):
    """Sorted language labels, their log priors, per-language piece log probabilities and the vocabulary trie."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    label: str = "lang",
    text: str = "text",
    iterations: int = 3,
    smoothing: float = 0.01,
) -> Model:
    """Train a model on all rows with a non-null label, using the vocabulary in a byte-level `.tiktoken` file.

    `smoothing` is the fraction of each language's probability mass spread uniformly over the pieces. Duplicate rows
    are each counted, and a text without letters contributes only to its language's prior.
    """
    spark = docs.sparkSession
    pieces = list(read_ranks(vocabulary_path))
    labeled_df = docs.filter(quoted_col(label).isNotNull())
    examples_df = labeled_df.select(
        quoted_col(label).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    max_languages = MAX_MODEL_BYTES // (8 * len(pieces))
    doc_counts = dict(
        examples_df.groupBy("language")
        .count()
        .orderBy("language")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} different labels are too many for a model of {len(pieces)} pieces"
        )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    uniform_log_probs = np.full((len(pieces), len(doc_counts)), -np.log(len(pieces)))
    model = Model(
        list(doc_counts), np.log(priors), uniform_log_probs, build_piece_trie(pieces)
    )

    batch_counts_df = examples_df.mapInArrow(
        partial(_word_counts, languages=model.languages),
        "language int, word string, n long",
    )
    with Scratch(spark, "words") as scratch:
        words_df = scratch.stage(
            batch_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model_bc = _broadcast_model(docs, model)
            expected_df = words_df.mapInArrow(
                partial(_expectation_step, shared=model_bc),
                "language int, piece int, uses double",
            )
            totals = (
                expected_df.groupBy("language", "piece")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            model_bc.unpersist()
            piece_counts = np.zeros_like(uniform_log_probs)
            piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = (
                totals["uses"].to_numpy()
            )
            discounted_probs = (
                (1 - smoothing)
                * piece_counts
                / np.maximum(piece_counts.sum(axis=0), 1e-300)
            )
            model = model._replace(
                log_probabilities=np.log(discounted_probs + smoothing / len(pieces))
            )
    return model


def identify_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add `lang_pred`, the most likely language of each text, and `score`, its posterior probability.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Ties
    go to the first language by name. Texts of any length are scored in full, even those without spaces. Duplicate
    rows are processed independently, and empty input produces empty output. Other columns are preserved, but
    existing columns with the output names are overwritten.
    """
    model_bc = _broadcast_model(docs, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, 2 * BATCH_BYTES):
            yield _classify(texts, _model_from_broadcast(model_bc))

    return with_struct_fields(
        docs, predict_language_udf(sanitize_text(text)), "lang_pred", "score"
    )


def log_likelihoods(words: pa.Array, model: Model) -> np.ndarray:
    """Return each word's log likelihood in each language, marginalized over all segmentations."""
    chunks, offsets = split_independent_chunks(words, model.trie)
    chunk_log_probs = np.zeros((len(chunks), len(model.languages)))
    batch_bytes = _LATTICE_CELLS // max(len(model.languages), 4)
    for indices, lattice in _short_lattices(chunks, model.trie, batch_bytes):
        chunk_log_probs[indices] = forward(lattice, model.log_probabilities)[
            lattice.last
        ]
    for index, blocked_word in _long_lattices(chunks, model.trie, batch_bytes):
        chunk_log_probs[index] = blocked_word.log_likelihood(model.log_probabilities)
    return segment_sums(chunk_log_probs, offsets)


def _short_lattices(
    chunks: pa.Array, trie: PieceTrie, batch_bytes: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    sizes = byte_lengths(chunks)
    short_indices = np.flatnonzero(sizes <= _MAX_SWEEP_BYTES)
    for batch_slice in balanced_slices(sizes[short_indices], batch_bytes):
        yield short_indices[batch_slice], build_lattice(
            chunks.take(short_indices[batch_slice]), trie
        )


def _long_lattices(
    chunks: pa.Array, trie: PieceTrie, batch_bytes: int
) -> Iterator[tuple[int, BlockedWord]]:
    for index in np.flatnonzero(byte_lengths(chunks) > _MAX_SWEEP_BYTES):
        yield index, BlockedWord(
            chunks[index].as_buffer().to_pybytes(), trie, batch_bytes
        )


def _broadcast_model(docs: DataFrame, model: Model) -> Broadcast:
    """Broadcast the model as plain tuples, because broadcasts are deserialized without access to this package."""
    return docs.sparkSession.sparkContext.broadcast((*model[:-1], tuple(model.trie)))


def _model_from_broadcast(shared: Broadcast) -> Model:
    return Model(*shared.value[:-1], PieceTrie(*shared.value[-1]))


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words that contain a letter. Return the dictionary, word ids and per-text offsets."""
    tokens = split_words(texts, _ALPHABET)
    unique_tokens, token_ids = distinct(tokens.values)
    has_letter = pc.match_substring_regex(unique_tokens, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    words = pc.binary_replace_slice(
        pc.utf8_lower(unique_tokens.filter(has_letter)), 0, 0, " "
    )
    word_positions = np.flatnonzero(has_letter[token_ids])
    return (
        words,
        (np.cumsum(has_letter) - 1)[token_ids[word_positions]],
        np.searchsorted(word_positions, tokens.bounds),
    )


def _classify(texts: pa.Array, model: Model) -> pa.Array:
    words, word_ids, offsets = _extract_words(texts)
    predicted_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        word_log_probs = np.ascontiguousarray(log_likelihoods(words, model).T)
        log_joint = (
            np.column_stack(
                [segment_sums(row[word_ids], offsets) for row in word_log_probs]
            )
            + model.log_priors
        )
        has_words = np.diff(offsets) > 0
        predicted_ids[has_words] = log_joint.argmax(axis=1)[has_words]
        scores[has_words] = (
            1
            / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                has_words
            ]
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _word_counts(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in balanced_slices(byte_lengths(batch["text"]), 2 * BATCH_BYTES):
            words, word_ids, offsets = _extract_words(batch["text"][rows])
            language_ids = pc.index_in(
                batch["language"][rows], pa.array(languages)
            ).to_numpy()[parent_indices(offsets)]
            pair_keys, counts = np.unique(
                word_ids * len(languages) + language_ids, return_counts=True
            )
            pair_word_ids, language_ids = np.divmod(pair_keys, len(languages))
            pair_words = words.take(pair_word_ids).cast(pa.string())
            yield pa.record_batch(
                {
                    "language": language_ids.astype(np.int32),
                    "word": pair_words,
                    "n": counts,
                }
            )


def _expectation_step(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = _model_from_broadcast(shared)
    piece_counts = np.zeros_like(model.log_probabilities)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            language_batch = batch.filter(languages == language)
            chunks, offsets = split_independent_chunks(
                language_batch["word"], model.trie
            )
            weights = language_batch["n"].to_numpy()[parent_indices(offsets)]
            for indices, lattice in _short_lattices(
                chunks, model.trie, _LATTICE_CELLS // 4
            ):
                piece_counts[:, language] += expected_uses(
                    lattice, model.log_probabilities[:, language], weights[indices]
                )
            for index, blocked_word in _long_lattices(
                chunks, model.trie, _LATTICE_CELLS // 4
            ):
                piece_counts[:, language] += weights[
                    index
                ] * blocked_word.expected_uses(model.log_probabilities[:, language])
    piece, language = (ids.astype(np.int32) for ids in np.nonzero(piece_counts))
    yield pa.record_batch(
        {"language": language, "piece": piece, "uses": piece_counts[piece, language]}
    )
