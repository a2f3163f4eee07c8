"""Tests for the queries and the corpus pipeline on edge-case, sample and empty tables."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from mashtun.llm import queries, queries_sql
from mashtun.sources.tables import load_table
from tests.llm.corpus import (
    assert_matches_sql,
    get_physical_plan,
    read_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_dicts

SCHEMAS = {
    queries.html_extraction: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
}


def test_exact_dedup_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, corpus_dir),
        corpus_dir,
        queries_sql.LARGEST_ID_PER_TEXT,
    )


def test_decontamination_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.decontamination(spark, corpus_dir),
        corpus_dir,
        queries_sql.BENCHMARK_OVERLAP,
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_one_non_null_result_per_input_row(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    key = result_df.columns[0]
    rows = collect_dicts(result_df)
    input_rows = read_rows(data_dir, "pages" if key == "page_id" else "documents")
    assert result_df.schema.simpleString() == f"struct<{SCHEMAS[query]}>"
    assert to_multiset([row[key]] for row in rows) == to_multiset(
        [row[key]] for row in input_rows
    )
    assert all(
        value is not None
        for row in rows
        for name, value in row.items()
        if name not in (key, "url")
    )


@pytest.mark.parametrize(
    "query", [queries.html_extraction, queries.token_counts, queries.bpe_round_trip]
)
def test_per_document_queries_use_one_python_udf_and_no_shuffle(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "Exchange" not in plan
    (udf_node,) = re.findall(r"ArrowEvalPython .*", plan)
    assert udf_node.count("pythonUDF") == 1


def test_filter_stages_return_an_unmodified_subset_of_input_rows(
    spark, sample_dir, scratch
):
    docs_df = load_table(spark, sample_dir, "documents")
    # Add synthetic near-duplicates that differ from their originals by a trailing space.
    near_duplicate_columns = {
        "doc_id": col("doc_id") + 10**6,
        "text": concat("text", lit(" ")),
    }
    docs_df = scratch.stage(
        with_clashing_columns(
            docs_df.union(
                docs_df.filter("doc_id < 20").withColumns(near_duplicate_columns)
            )
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = scratch.stage(stage(spark, docs_df, sample_dir))
        assert filtered_df.schema == docs_df.schema
        assert (
            to_multiset(filtered_df) < to_multiset(docs_df)
            and filtered_df.count() > 0.75 * docs_df.count()
        )
        docs_df = filtered_df
    encoded_rows = collect_dicts(corpus_pipeline.run(spark, sample_dir))
    assert to_multiset([row["doc_id"]] for row in encoded_rows) == to_multiset(
        docs_df.select("doc_id")
    )
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["ids"]) > 0
        for row in encoded_rows
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_tables(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    docs_df = with_clashing_columns(load_table(spark, data_dir, "documents"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert [row["decodes_to_text"] for row in collect_dicts(result_df)] == [
            True
        ] * docs_df.count()
    else:
        assert result_df.columns == docs_df.columns and to_multiset(
            result_df
        ) <= to_multiset(docs_df)
