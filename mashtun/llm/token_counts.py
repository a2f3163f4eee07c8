"""Count tokens per text for token budgets and context length limits.

Arrow UDFs encode batches of similar byte size and return only the counts. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor

from mashtun.llm.arrays import BATCH_BYTES, rebatch_by_bytes, segment_sums
from mashtun.llm.columns import sanitize_text
from mashtun.llm.segments import (
    SplitRules,
    SegmentCache,
    cut,
    iter_encodings,
    load_tokenizer,
)
from mashtun.llm.vocabularies import unspell

TokenCounter = Callable[[pa.Array], np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 1024,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    The tokenizer is a `.json` file from the tokenizers library or a SentencePiece `.model`. Counts match the
    library's output for the whole text, excluding BOS and EOS tokens. Special token strings inside a text get the
    library's default handling. Texts are split only when the tokenizer's own rules guarantee that it is safe.

    Null is treated as an empty string, which has no tokens. Duplicate rows are each counted, and empty input
    returns no rows. Other columns are preserved unless they share a name with an output column.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"expected a tokenizer file ending in one of {sorted(_COUNTER_FACTORIES)}, not {path.name}"
        )
    load_counter = partial(_COUNTER_FACTORIES[path.suffix], path.read_bytes())

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter()
        for texts in rebatch_by_bytes(batches, batch_bytes):
            yield pa.array(count(texts), pa.int64())

    content = sanitize_text(text)
    with_counts = docs.withColumns(
        {
            "n_bytes": octet_length(content).cast("long"),
            "n_tokens": token_count(content),
        }
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def _tokenizers_counter(tokenizer_json: bytes) -> TokenCounter:
    tokenizer = load_tokenizer(tokenizer_json.decode())
    rules, config = SplitRules(b""), json.loads(tokenizer_json)
    if _splits_at_words(config):
        added_tokens = (token["content"].encode() for token in config["added_tokens"])
        rules = SplitRules.of_word_pattern(
            map(unspell, tokenizer.get_vocab()), added_tokens
        )
        rules = rules if _is_plain_bpe(config) else SplitRules(rules.breaks)
    length_cache = SegmentCache(
        lambda values: pa.array(
            np.fromiter(map(len, iter_encodings(tokenizer, values)), np.int64)
        )
    )

    def count(texts: pa.Array) -> np.ndarray:
        segments = cut(texts, rules)
        return segment_sums(
            length_cache(segments.values).to_numpy()[segments.which], segments.bounds
        )

    return count


def _splits_at_words(config: dict) -> bool:
    """Return whether text reaches the ByteLevel regex unmodified and no added token consumes whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the model is BPE and no token depends on word boundaries."""
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return "merges" in model and not (
        has_affixes or any(token["single_word"] for token in config["added_tokens"])
    )


def _sentencepiece_counter(model: bytes) -> TokenCounter:
    processor = SentencePieceProcessor(model_proto=model)
    breaks = b" " if _respects_word_boundaries(processor) else b""

    def count(texts: pa.Array) -> np.ndarray:
        # The model prepends a space, so make every segment start with one, then strip it for the model to add back.
        segments = cut(pc.binary_replace_slice(texts, 0, 0, " "), SplitRules(breaks))
        words = pc.utf8_slice_codeunits(segments.values, 1).to_pylist()
        lengths = np.fromiter(
            map(len, processor.encode(words, num_threads=1)), np.int64
        )
        return segment_sums(lengths[segments.which], segments.bounds)

    return count


def _respects_word_boundaries(processor: SentencePieceProcessor) -> bool:
    """Return whether the model prepends a space and no piece contains a space after a non-space character."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    adds_prefix_space = processor.encode("a b") == processor.encode(
        "a"
    ) + processor.encode("b")
    return adds_prefix_space and not any("▁" in piece.lstrip("▁") for piece in pieces)


_COUNTER_FACTORIES = {".json": _tokenizers_counter, ".model": _sentencepiece_counter}
