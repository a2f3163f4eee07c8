"""Tests for token counts and byte-level BPE against reference tokenizers run on unsegmented text."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mashtun.llm import byte_bpe
from mashtun.llm.arrays import balanced_slices
from mashtun.llm.queries import bpe_round_trip, multilingual_codec
from mashtun.llm.segments import SegmentCache, cut
from mashtun.llm.token_counts import count_tokens
from mashtun.llm.vocabularies import read_ranks, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_texts,
    read_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

PARTS = [
    *"aaeht \n\t'sé1.=  ▁。",
    " ",
    "  ",
    "the",
    "'ll",
    "🍺",
    "<|endoftext|>",
    "====",
    "\r\n",
]
UNSPACED_PARTS = [
    *"日本語のテキストです東京",
    "é́",
    "ll",
    "'",
    "<|endoftext|>",
    "。",
    "1",
    "🍺",
    "\u3000",
]
TEXTS = (
    EDGE_CASE_TEXTS
    + random_texts(3000, PARTS, 16)
    + random_texts(40, UNSPACED_PARTS, 5000)
    + ["日本語のテキスト" * 2000]
)


@pytest.fixture(scope="module")
def codec() -> byte_bpe.Codec:
    return multilingual_codec()


def _library_count(path: str):
    if path.endswith(".model"):
        return lambda text, model=SentencePieceProcessor(model_file=path): len(
            model.encode(text)
        )
    return lambda text, model=Tokenizer.from_file(path): len(
        model.encode(text, add_special_tokens=False)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    docs_df = with_clashing_columns(documents(spark, TEXTS).coalesce(2))
    reference_count = _library_count(tokenizer_file(name))
    rows = collect_sorted(
        count_tokens(docs_df, tokenizer_file(name), limit=5, batch_bytes=10_000)
    )
    expected = [
        (len(text.encode()), reference_count(text), reference_count(text) > 5)
        for text in (text or "" for text in TEXTS)
    ]
    assert [
        (row["n_bytes"], row["n_tokens"], row["over_limit"]) for row in rows
    ] == expected


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tiktoken"):
        count_tokens(documents(spark, []), tokenizer_file("byte_bpe_50k.tiktoken"))


def test_batches_are_balanced_by_bytes_not_by_rows():
    sizes = np.array([1] * 100 + [100] + [0] * 5 + [50, 50])
    batches = balanced_slices(sizes, 100)
    assert [int(sizes[batch].sum()) for batch in batches] == [100, 100, 100]
    assert balanced_slices(sizes[:0], 100) == [] and balanced_slices(
        sizes[101:106], 100
    ) == [slice(0, 5)]


@pytest.mark.parametrize("unit", ["これは日本語です。", "日本語のテキスト"])
def test_long_text_without_spaces_is_split_into_short_segments(codec, unit):
    segments = cut(pa.array([unit * 100_000]), codec.borders)
    assert pc.max(pc.binary_length(segments.values)).as_py() < 4000
    assert "".join(segments.values.take(segments.which).to_pylist()) == unit * 100_000


def test_cache_recomputes_segments_that_exceed_its_capacity():
    computed = []

    def compute_lengths(segments: pa.Array) -> pa.Array:
        computed.extend(segments.to_pylist())
        return pc.utf8_length(segments)

    cache = SegmentCache(compute_lengths, limit=100)
    for batch in (["a", "bb"], ["bb", "c" * 200, "a"], ["c" * 200], []):
        assert cache(pa.array(batch, pa.large_string())).to_pylist() == list(
            map(len, batch)
        )
    assert computed == ["a", "bb", "c" * 200, "c" * 200]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, sample_dir):
    texts = TEXTS + [row["text"] for row in read_rows(sample_dir, "documents")]
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_sorted(
        byte_bpe.round_trip(
            with_clashing_columns(documents(spark, texts)), codec, batch_bytes=50_000
        )
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        assert row["ids"] == reference_tokenizer.encode_ordinary(text)
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)


def test_query_hashes_match_tiktoken_ids_and_input_text(spark, odd_corpus):
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    expected = []
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in read_rows(odd_corpus, "documents"):
        ids = reference_tokenizer.encode_ordinary(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"] or "")
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_multiset(bpe_round_trip(spark, odd_corpus)) == to_multiset(expected)


def test_offsets_match_reference_tokenizer(spark, codec):
    reference_tokenizer = Tokenizer.from_str(codec.definition)
    for row in collect_sorted(
        byte_bpe.encode(documents(spark, TEXTS).coalesce(2), codec)
    ):
        assert (
            list(zip(row["starts"], row["ends"]))
            == reference_tokenizer.encode(row["text"] or "").offsets
        )


def test_decode_concatenates_token_bytes_before_utf8_decoding(spark, codec):
    ids = Tokenizer.from_str(codec.definition).encode("a𓀀").ids
    assert len(ids) > 2
    cases = [ids, ids[:-1], ids[2:], None, [], [ids[0], None, -1, 10**6]]
    rows = collect_sorted(
        byte_bpe.decode(
            spark.createDataFrame(enumerate(cases), "doc_id long, ids array<int>"),
            codec,
        )
    )
    assert [row["decoded_text"] for row in (rows[0], rows[1], *rows[3:])] == [
        "a𓀀",
        "a�",
        "",
        "",
        "a" + "�" * 3,
    ]
    assert "a𓀀".encode().startswith(rows[1]["decoded_bytes"]) and "𓀀".encode().endswith(
        rows[2]["decoded_bytes"]
    )
