"""Byte-level BPE: encode texts to token ids with offsets, and decode ids back to texts.

Arrow batches are encoded with the tokenizers library. It represents each byte as one printable character, so a
vocabulary of ranked byte strings is mapped to that alphabet, and decoding maps it back. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from mashtun.llm.arrays import (
    BATCH_BYTES,
    rebatch_by_bytes,
    balanced_slices,
    sizes_to_offsets,
    flat_bytes,
    to_list_array,
    to_string_array,
    segment_sums,
)
from mashtun.llm.columns import quoted_col, sanitize_text, with_struct_fields
from mashtun.llm.segments import (
    SplitRules,
    SegmentCache,
    cut,
    iter_encodings,
    load_tokenizer,
)
from mashtun.llm.vocabularies import read_ranks, token_bytes_to_string, unspell

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Intermediate arrays use tens of bytes per token.
_IDS_PER_BATCH = 1 << 17

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary, decoded_text string"


@dataclass(frozen=True)
class Codec:
    """A serialized tokenizer, the bytes for each token id, and the rules for splitting texts into segments."""

    definition: str
    tokens: pa.Array
    borders: SplitRules

    @classmethod
    def from_ranks(cls, path: str, pattern: str = WORD_PATTERN) -> Self:
        """Build a codec that matches tiktoken's ids for a rank file and pattern, without special tokens."""
        ranks = read_ranks(path)
        splits = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
        merges = [
            (token_bytes_to_string(parts[0]), token_bytes_to_string(parts[1]))
            for parts in splits
            if len(parts) == 2
        ]
        vocabulary = {
            token_bytes_to_string(token): rank for token, rank in ranks.items()
        }
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        token_strings = map(tokenizer.id_to_token, range(max(ranks.values()) + 1))
        tokens = [
            None if token_string is None else unspell(token_string)
            for token_string in token_strings
        ]
        split_rules = (
            SplitRules.of_word_pattern(ranks)
            if pattern == WORD_PATTERN
            else SplitRules(b"")
        )
        return cls(tokenizer.to_str(), pa.array(tokens, pa.large_binary()), split_rules)

    def segment_encoder(self) -> SegmentCache:
        """Load the tokenizer and return the cached segment-to-ids encoder that a task passes to `encode`."""
        tokenizer = load_tokenizer(self.definition)
        ids_type = pa.list_(pa.int32())
        return SegmentCache(
            lambda segments: pa.array(
                [encoding.ids for encoding in iter_encodings(tokenizer, segments)],
                ids_type,
            )
        )

    def encode(
        self, encoder: SegmentCache, texts: pa.Array
    ) -> Iterator[dict[str, pa.Array]]:
        """Encode a batch of texts, yielding token ids and their character offsets in sub-batches."""
        segments = cut(texts, self.borders)
        id_lists = encoder(segments.values)
        for row_slice in balanced_slices(
            segment_sums(_list_lengths(id_lists)[segments.which], segments.bounds),
            _IDS_PER_BATCH,
        ):
            offsets = segments.bounds[row_slice.start : row_slice.stop + 1]
            ordered_ids = id_lists.take(segments.which[offsets[0] : offsets[-1]])
            yield self._with_offsets(
                ordered_ids.flatten(),
                ordered_ids.offsets.to_numpy()[offsets - offsets[0]],
            )

    def _with_offsets(self, ids: pa.Array, offsets: np.ndarray) -> dict[str, pa.Array]:
        ends, starts = (table[ids.to_numpy()] for table in self._characters)
        # Subtract each text's total from the first token of the next, so a single cumulative sum resets for every text.
        non_empty = np.flatnonzero(np.diff(offsets))
        ends[offsets[non_empty[1:]]] -= segment_sums(ends, offsets)[non_empty[:-1]]
        np.subtract(np.cumsum(ends, dtype=np.int32, out=ends), starts, out=starts)
        return {
            name: to_list_array(values, offsets)
            for name, values in {"ids": ids, "starts": starts, "ends": ends}.items()
        }

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables by id: the number of characters that start in the token, and the number it overlaps."""
        data, offsets = flat_bytes(self.tokens.fill_null(b"?"))
        is_lead_byte = ((data & 0xC0) != 0x80).astype(np.int32)
        return (
            segment_sums(is_lead_byte, offsets),
            segment_sums(is_lead_byte, offsets) + 1 - is_lead_byte[offsets[:-1]],
        )

    def decode(self, id_lists: pa.Array) -> dict[str, pa.Array]:
        """Decode id lists to bytes and text. Bytes are concatenated first to restore characters split across tokens."""
        all_ids = id_lists.flatten()
        id_offsets = sizes_to_offsets(_list_lengths(id_lists))
        data = bytearray()
        byte_offsets = np.zeros_like(id_offsets)
        for start in range(0, len(all_ids), _IDS_PER_BATCH):
            ids = all_ids[start : start + _IDS_PER_BATCH]
            in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
            chunk, token_offsets = flat_bytes(
                self.tokens.take(pc.if_else(in_range, ids, None)).fill_null(
                    "\ufffd".encode()
                )
            )
            data += chunk.data
            byte_offsets += token_offsets[np.clip(id_offsets - start, 0, len(ids))]
        decoded_bytes = to_string_array(
            np.frombuffer(data, np.uint8), byte_offsets
        ).cast(pa.binary())
        decoded_texts = [
            content.decode(errors="replace") for content in decoded_bytes.to_pylist()
        ]
        return {
            "decoded_bytes": decoded_bytes,
            "decoded_text": pa.array(decoded_texts, pa.string()),
        }


def encode(
    docs: DataFrame, codec: Codec, text: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tokenize each text in full, adding token `ids` and their `starts` and exclusive `ends` in code points.

    If a character is split across tokens, each of them covers that character. Null is treated as the empty string,
    which has no tokens. Texts of any length are encoded in segments, with the same result as encoding them whole.
    Duplicate rows are each encoded, and empty input gives empty output. Other columns are preserved unless they
    share a name with an output column.
    """

    @arrow_udf(_ENCODED_SCHEMA)
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec.segment_encoder()
        for texts in rebatch_by_bytes(batches, batch_bytes):
            yield from map(_to_struct_array, codec.encode(encoder, texts))

    return with_struct_fields(
        docs, encode_udf(sanitize_text(text)), "ids", "starts", "ends"
    )


def decode(df: DataFrame, codec: Codec, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids, adding `decoded_bytes` and `decoded_text`.

    If a list starts or ends mid-character, the partial bytes are preserved and appear as U+FFFD in the text. A null
    or unknown id decodes to U+FFFD in both columns, and a null list decodes to the empty string. Rows and other
    columns are handled as in `encode`.
    """

    @arrow_udf(_DECODED_SCHEMA)
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in balanced_slices(_list_lengths(id_lists), _IDS_PER_BATCH):
                yield _to_struct_array(codec.decode(id_lists[row_slice]))

    return with_struct_fields(
        df, decode_udf(quoted_col(ids)), "decoded_bytes", "decoded_text"
    )


def round_trip(
    docs: DataFrame, codec: Codec, text: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Encode and decode in a single UDF, to avoid sending the ids to the JVM and back between the two steps."""

    @arrow_udf(f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec.segment_encoder()
        for texts in rebatch_by_bytes(batches, batch_bytes):
            for encoded in codec.encode(encoder, texts):
                yield _to_struct_array(encoded | codec.decode(encoded["ids"]))

    result = round_trip_udf(sanitize_text(text))
    return with_struct_fields(
        docs, result, "ids", "starts", "ends", "decoded_bytes", "decoded_text"
    )


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair that rank-ordered merging joins into `token`, or a different number of parts if there is none.

    Merges within a token's bytes happen in the same order in any text, so no other pair can produce it.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _list_lengths(id_lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()


def _to_struct_array(fields: dict[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
