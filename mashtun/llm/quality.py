"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al., EACL 2017).

The embeddings of a document's hashed words, word pairs and character n-grams are averaged and passed to a softmax
layer. They are trained with stochastic gradient descent in NumPy on a bounded sample of labeled rows. The model
has a fixed size, and scoring processes each text in full without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    min_by,
    octet_length,
    xxhash64,
)

from mashtun.llm.arrays import (
    rebatch_by_bytes,
    sizes_to_offsets,
    distinct,
    parent_indices,
    concat_ranges,
    split_words,
    segment_sums,
    build_translation_table,
)
from mashtun.llm.columns import quoted_col, unique_column_name, sanitize_text

# Case and punctuation are strong quality signals, so tokenization preserves both.
_ALPHABET = build_translation_table(b" \t\n\v\f\r", lower=False)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters and training sample limits.

    Pair features are word bigrams and repeats of a word within `repeat_reach` positions. All repeats at the same
    distance share an embedding, so repetition is detected even for words not seen in training.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    character_ngrams: tuple[int, ...] = (2, 3, 4)
    repeat_reach: int = 4
    epochs: int = 8
    learning_rate: float = 0.2
    sample_rows: int = 6000
    sample_bytes: int = 16 << 20
    seed: int = 0


class Model(NamedTuple):
    """An embedding per hash bucket, plus the softmax weights and bias for labels 0 and 1."""

    settings: Settings
    examples: int
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    settings: Settings = Settings(),
) -> Model:
    """Train a model on the documents whose key is labeled 0 or 1.

    Rows are sampled by key hash, so the sample does not depend on partitioning. It is capped at `sample_rows`
    untruncated texts and `sample_bytes` in total. Null keys and other labels are ignored. A duplicate key contributes
    one of its texts, and a key with both labels contributes one example per label. With no training examples, the
    model scores every text 0.5.
    """
    sample_hash = xxhash64("key", lit(settings.seed))
    normalized_labels = labels.select(
        quoted_col(key).alias("key"), quoted_col(label).cast("int").alias("label")
    )
    sampled_labels = normalized_labels.filter(
        col("key").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    sampled_labels = sampled_labels.orderBy(sample_hash, "label").limit(
        settings.sample_rows
    )
    texts = docs.select(
        quoted_col(key).alias("key"), sanitize_text(text).alias("text")
    ).join(broadcast(sampled_labels), "key")
    examples = texts.groupBy("key", "label").agg(
        min_by("text", xxhash64("text")).alias("text")
    )
    order_by = [sample_hash, col("label")]
    text_bytes = octet_length("text")
    candidates = (
        examples.filter(text_bytes <= settings.sample_bytes)
        .orderBy(*order_by)
        .limit(settings.sample_rows)
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        candidates.withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= settings.sample_bytes)
        .toArrow()
    )
    return _train_sgd(
        list(_iter_feature_bags(sample["text"].combine_chunks(), settings)),
        sample["label"].to_numpy(),
        settings,
    )


def score_texts(
    docs: DataFrame, model: Model, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if the score is at least `threshold`.

    Null texts and texts with no words are scored from the bias alone. Identical texts get identical scores, and empty
    input returns no rows. Existing `score` and `predicted` columns are overwritten, and all others are preserved.
    """
    scored = docs.withColumn("score", _score_column(docs, model, text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_rejected(
    docs: DataFrame, model: Model, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Return the rows for which `score_texts` predicts 1, unchanged. A model trained on no examples keeps all rows."""
    if model.examples == 0:
        return docs
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, _score_column(docs, model, text))
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _score_column(docs: DataFrame, model: Model, text: str) -> Column:
    # Averaging and the output layer are linear, so each embedding reduces to one term in the log-odds of label 1.
    log_odds = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    )
    settings = model.settings
    bias = float(model.bias[1] - model.bias[0])

    @arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_bytes(batches, _BATCH_BYTES):
            features = _extract_features(texts, settings)
            word_log_odds = segment_sums(
                log_odds.value[features.subwords].astype(np.float64),
                features.subword_bounds,
            )
            total = segment_sums(word_log_odds[features.words], features.word_bounds)
            count = segment_sums(
                np.diff(features.subword_bounds)[features.words], features.word_bounds
            )
            for pairs, bounds in features.pairs:
                total += segment_sums(log_odds.value[pairs].astype(np.float64), bounds)
                count += np.diff(bounds)
            yield pa.array(
                np.exp(-np.logaddexp(0, -(total / np.maximum(count, 1) + bias)))
            )

    return predict_proba(sanitize_text(text))


class _Features(NamedTuple):
    """Vocabulary indices of each text's words, plus the hash buckets for each vocabulary word and each pair type."""

    words: np.ndarray
    word_bounds: np.ndarray
    subwords: np.ndarray
    subword_bounds: np.ndarray
    pairs: list[tuple[np.ndarray, np.ndarray]]


def _extract_features(texts: pa.Array, settings: Settings) -> _Features:
    to_buckets = lambda hashes: (
        hashes * _MULTIPLIER >> np.uint64(64 - settings.bucket_bits)
    ).astype(np.int32)
    tokenized = split_words(texts, _ALPHABET)
    vocabulary, word_ids = distinct(tokenized.values)
    vocab_words = vocabulary.to_pylist()
    word_hashes = np.fromiter(
        (xxhash.xxh64_intdigest(word.encode()) for word in vocab_words), np.uint64
    )

    # Pad each word with a space on both sides so that n-grams capture word boundaries.
    code_points = np.frombuffer(
        "".join(f" {word} " for word in vocab_words).encode("utf-32-le"), np.uint32
    )
    padded_lengths = np.fromiter(map(len, vocab_words), np.int64) + 2
    ngram_counts = [
        np.maximum(padded_lengths - size + 1, 0) for size in settings.character_ngrams
    ]
    subword_bounds = sizes_to_offsets(1 + sum(ngram_counts))
    subwords = np.empty(subword_bounds[-1], np.int32)
    subwords[subword_bounds[:-1]], write_offsets = (
        to_buckets(word_hashes),
        subword_bounds[:-1] + 1,
    )
    for size, count in zip(settings.character_ngrams, ngram_counts):
        starts = concat_ranges(sizes_to_offsets(padded_lengths)[:-1], count)
        hashes = np.full(len(starts), size, np.uint64)
        for offset in range(size):
            hashes = hashes * _MULTIPLIER + code_points[starts + offset]
        subwords[concat_ranges(write_offsets, count)], write_offsets = (
            to_buckets(hashes),
            write_offsets + count,
        )

    remaining_words = tokenized.bounds[1:][
        parent_indices(tokenized.bounds)
    ] - np.arange(len(word_ids))
    pair_starts = np.flatnonzero(remaining_words > 1)
    bigrams = to_buckets(
        word_hashes[word_ids[pair_starts]] * _MULTIPLIER
        + word_hashes[word_ids[pair_starts + 1]]
    )
    pairs = [(bigrams, np.searchsorted(pair_starts, tokenized.bounds))]
    for distance in range(1, settings.repeat_reach + 1):
        pair_starts = np.flatnonzero(
            (word_ids[:-distance] == word_ids[distance:])
            & (remaining_words[:-distance] > distance)
        )
        pairs.append(
            (
                to_buckets(np.full(len(pair_starts), distance, np.uint64)),
                np.searchsorted(pair_starts, tokenized.bounds),
            )
        )
    return _Features(word_ids, tokenized.bounds, subwords, subword_bounds, pairs)


def _iter_feature_bags(
    texts: pa.Array, settings: Settings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for batch in rebatch_by_bytes([texts], _BATCH_BYTES):
        features = _extract_features(batch, settings)
        subword_counts = np.diff(features.subword_bounds)
        for i, (start, end) in enumerate(pairwise(features.word_bounds)):
            word_ids = features.words[start:end]
            subwords = features.subwords[
                concat_ranges(
                    features.subword_bounds[word_ids], subword_counts[word_ids]
                )
            ]
            feature_ids = np.concatenate(
                [
                    subwords,
                    *(
                        pairs[bounds[i] : bounds[i + 1]]
                        for pairs, bounds in features.pairs
                    ),
                ]
            )
            buckets, counts = np.unique(feature_ids, return_counts=True)
            yield buckets, (counts / max(len(feature_ids), 1)).astype(np.float32)


def _train_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: Settings
) -> Model:
    """Minimize cross-entropy loss one example at a time, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)
    order = [
        index for _ in range(settings.epochs) for index in rng.permutation(len(bags))
    ]
    for step, index in enumerate(order):
        (buckets, freqs), learning_rate = bags[index], settings.learning_rate * (
            1 - step / len(order)
        )
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        logits = hidden @ output_weights + bias
        error = learning_rate * (
            np.exp(logits - np.logaddexp.reduce(logits)) - targets[labels[index]]
        )
        # Normalize the update so that the change in a text's mean embedding is independent of its feature count.
        embeddings[buckets] = vectors - np.outer(
            freqs / max(freqs @ freqs, 1e-12), output_weights @ error
        )
        output_weights -= np.outer(hidden, error)
        bias -= error
    return Model(settings, len(bags), embeddings, output_weights, bias)
