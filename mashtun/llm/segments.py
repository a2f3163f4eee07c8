"""Cutting texts where no token can lie across the cut.

Tokenizers that first split at words never join a white space character to the visible character before it.
Texts that are cut there give the same tokens as whole, a long text never reaches the tokenizer in one piece,
and a segment that recurs is encoded once. Long stretches without white space, as in Japanese, are cut after letters.
"""

import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from mashtun.llm.arrays import rebatch_by_bytes, distinct, flat_bytes, to_string_array

# What any tokenizer may take for white space. U+2581 stands for a space in SentencePiece models.
_SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u2581",
]
_SPACE_CODES = {
    size: [
        int.from_bytes(space.encode())
        for space in _SPACES
        if len(space.encode()) == size
    ]
    for size in (1, 2, 3)
}
# The library keeps some hundred bytes per token until its results are dropped.
_ENCODE_BATCH_BYTES = 32 << 10
_MAX_CACHE_BYTES = 8 << 20
# A long segment is cut again at the first safe place after every so many characters.
_TARGET_SEGMENT_LENGTH = 1024


class SplitRules(NamedTuple):
    """Where a tokenizer's texts may be cut: before the bytes `breaks` and, if its tokens are known, after letters.

    `joined` are the pairs of bytes that lie within any token, and `reserved` those within added tokens.
    """

    breaks: bytes
    joined: frozenset[bytes] | None = None
    reserved: frozenset[bytes] = frozenset()

    @classmethod
    def of_word_pattern(
        cls, tokens: Iterable[bytes], added: Iterable[bytes] = ()
    ) -> Self:
        """For byte-level BPE behind the pattern that keeps letters apart from all else."""
        pairs = lambda some: frozenset(
            token[i : i + 2] for token in some for i in range(len(token) - 1)
        )
        return cls(b" \n", pairs(tokens), pairs(added))

    def may_part(self, before: str, after: str) -> bool:
        """Whether a letter is followed by something that the pattern keeps apart from it, or that no merge joins."""
        pair = before.encode()[-1:] + after.encode()[:1]
        if _unicode_categories(before) != {"L"} or pair in self.reserved:
            return False
        return pair not in self.joined or _unicode_categories(after) <= {
            "N",
            "P",
            "S",
            "Z",
        }


class Segments(NamedTuple):
    """Text `i` consists of the segments `values[which[bounds[i]:bounds[i + 1]]]`."""

    values: pa.Array
    which: np.ndarray
    bounds: np.ndarray


class SegmentCache:
    """A function of distinct segments that remembers its results from batch to batch.

    It stops learning at a fixed size, by when it has met the common segments.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = _MAX_CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._segments = pa.array([], pa.large_string())
        self._results = compute(self._segments)

    def __call__(self, segments: pa.Array) -> pa.Array:
        places = pc.index_in(segments, self._segments)
        is_new = places.is_null()
        new = segments.filter(is_new)
        results = pa.concat_arrays([self._results, self._compute(new)])
        places = pc.replace_with_mask(
            places, is_new, np.arange(len(self._results), len(results), dtype=np.int32)
        )
        if self._segments.nbytes + new.nbytes <= self._limit:
            self._segments, self._results = (
                pa.concat_arrays([self._segments, new]),
                results,
            )
        return results.take(places)


def cut(texts: pa.Array, borders: SplitRules) -> Segments:
    """Cut before each break that follows a visible character and does not end its text, and within long stretches."""
    data, bounds = flat_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    for byte in borders.breaks:
        is_cut[:-1] |= data == byte
    places = np.flatnonzero(is_cut)
    is_cut[places[_follows_space(data, places)]] = False
    is_cut[bounds - 1] = False
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    if borders.joined is not None and len(
        long := np.flatnonzero(np.diff(cuts) > 2 * _TARGET_SEGMENT_LENGTH)
    ):
        for start, end in zip(cuts[long], cuts[long + 1]):
            is_cut[
                start
                + np.fromiter(
                    _iter_split_offsets(str(data[start:end], "utf-8"), borders),
                    np.int64,
                )
            ] = True
        cuts = np.flatnonzero(is_cut)
    return Segments(
        *distinct(to_string_array(data, cuts)), np.searchsorted(cuts, bounds)
    )


def _iter_split_offsets(text: str, borders: SplitRules) -> Iterator[int]:
    start = 0
    place = _TARGET_SEGMENT_LENGTH
    offset = 0
    while place < len(text):
        if borders.may_part(text[place - 1], text[place]):
            offset += len(text[start:place].encode())
            yield offset
            start = place
            place = place + _TARGET_SEGMENT_LENGTH
        else:
            place += 1


def _unicode_categories(character: str) -> set[str]:
    """The character's major category in an old and a new version of Unicode; a tokenizer's lies between them."""
    return {
        unicodedata.category(character)[0],
        unicodedata.ucd_3_2_0.category(character)[0],
    }


def _follows_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    found = np.zeros(len(places), bool)
    last_bytes = np.zeros(len(places), np.int32)
    for size, codes in _SPACE_CODES.items():
        last_bytes |= data[np.maximum(places - size, 0)].astype(np.int32) << 8 * (
            size - 1
        )
        found |= np.isin(last_bytes, codes)
    return found


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer for use in a task: one thread, no truncation and no padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def iter_encodings(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoding]:
    """The encoding of each text without added special tokens, from batch calls of about equal size."""
    for batch in rebatch_by_bytes([texts], _ENCODE_BATCH_BYTES):
        yield from tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
