"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir). `sf_dir` is the input table directory, used to load `labels` and `benchmark`.
All stages but the last only filter `docs`, preserving its values and columns regardless of column names.
No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from mashtun.llm.byte_bpe import round_trip
from mashtun.llm.columns import sanitize_text
from mashtun.llm.decontamination import drop_contaminated
from mashtun.llm.exact_dedup import drop_exact_duplicates
from mashtun.llm.quality import drop_rejected
from mashtun.llm.queries import multilingual_codec, quality_model
from mashtun.llm.simhash import drop_near_duplicates
from mashtun.sources.scratch import Scratch
from mashtun.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier scores below 0.7. Keep all rows if there are no training labels.

    Null text is scored as an empty string and long texts are not truncated. Duplicate rows are kept or dropped
    together, and all columns are preserved.
    """
    return drop_rejected(docs, quality_model(docs, sf_dir), threshold=0.7)


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id and all its columns.

    Null text is treated as an empty string and long texts are compared in full. Duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_per_near_copy_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Clusters are connected components of SimHash fingerprints linked by a Hamming distance of at most 3. Null and
    empty texts have fingerprint 0, and long texts are hashed in full. Duplicate rows collapse to one, and all columns
    are preserved.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and long texts are searched in full. Duplicate rows are kept or dropped together,
    and all columns are preserved.
    """
    return drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to its text.

    Null text is treated as an empty string and long texts are encoded in full. Returns one row per input row,
    including duplicates. Other input columns are dropped.
    """
    return round_trip(docs.select("doc_id", "text"), multilingual_codec()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded_bytes") == sanitize_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_per_text),
    ("simhash_near_dedup", keep_one_per_near_copy_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = load_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return Scratch(spark, "corpus").stage(last_stage(spark, docs, sf_dir))
