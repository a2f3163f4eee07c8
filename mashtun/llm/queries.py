"""Queries that run the text operators with production parameters on a directory of input tables.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label). Large results are reported as counts and
SHA-256 digests, which can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from mashtun.llm import byte_bpe, quality
from mashtun.llm.columns import sha256_of_list
from mashtun.llm.decontamination import find_contamination
from mashtun.llm.digests import sha256_of_sorted
from mashtun.llm.embedding_dedup import similar_vector_groups
from mashtun.llm.exact_dedup import exact_duplicate_groups
from mashtun.llm.html_extraction import extract_main_text
from mashtun.llm.language import identify_language, train_language_model
from mashtun.llm.periodic_runs import find_periodic_runs, longest_run
from mashtun.llm.pii import find_pii
from mashtun.llm.pii_rules import KINDS
from mashtun.llm.prefix_trie import build_prefix_trie
from mashtun.llm.simhash import near_duplicate_groups
from mashtun.llm.token_counts import count_tokens
from mashtun.llm.vocabularies import tokenizer_file
from mashtun.sources.tables import load_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the document with identical text and the largest ID."""
    groups = exact_duplicate_groups(_load_documents(spark, data_dir), keep="largest")
    return groups.withColumnRenamed("content_hash", "text_sha256")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_main_text(load_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        _load_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER), limit=1024
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    return byte_bpe.round_trip(
        _load_documents(spark, data_dir), multilingual_codec()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha256_of_list(col("ids")).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    return find_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha256_of_list(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule matches, and all spans as `kind:start:end`."""

    def format_spans(spans_col: str) -> Column:
        return transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("rule_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(_load_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, KINDS),
        sha256_of_list(format_spans("rule_spans")).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained without the held-out labels."""
    docs = _load_documents(spark, data_dir)
    scored = quality.score_texts(docs, quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, using a model trained without the held-out documents."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(
        docs.filter(~is_held_out()), tokenizer_file(MULTILINGUAL_RANKS)
    )
    return identify_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector, count the same-label vectors with cosine similarity >= 0.98 and identify the one to keep."""
    return similar_vector_groups(
        load_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes from `build_prefix_trie`, each with a digest of the IDs of the conversations that end there."""
    node_key = ["conv_id", "depth"]
    trie = build_prefix_trie(turns, conversations)
    ending_digests = sha256_of_sorted(trie.endings, node_key, "member", "ends_sha256")
    numeric_cols = [
        *node_key,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return trie.nodes.join(ending_digests, node_key, "left").select(
        *(col(name).cast("long") for name in numeric_cols),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of at least twelve words.

    Returns the run count, the longest run, and digests of all runs and of the collapsed text.
    """
    with_runs = find_periodic_runs(docs.select("doc_id", "text"), min_words=12)
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.withColumn("longest", longest_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout set excluded from training. Rows with a null ID are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(docs: DataFrame, data_dir: str) -> quality.Model:
    """Train the quality classifier on the labeled documents that are not held out."""
    labels = load_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    return quality.train_classifier(docs, labels, label="quality")


def multilingual_codec() -> byte_bpe.Codec:
    """Load the byte-level BPE codec used to encode the corpus."""
    return byte_bpe.Codec.from_ranks(tokenizer_file(MULTILINGUAL_RANKS))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")
