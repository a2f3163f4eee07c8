"""Small test corpora for the text operators. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_multiset

SCHEMAS = {
    "documents": pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    ),
    "labels": pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())]),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "pages": pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    ),
    "embeddings": pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float64())),
            ("label", pa.int32()),
        ]
    ),
    "conversations": pa.schema(
        [
            ("conv_id", pa.int64()),
            ("turn", pa.int64()),
            ("role", pa.string()),
            ("text", pa.string()),
        ]
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "a ",
    " a",
    "a  b \n c\n\nd \n",
    "It's WE'LL they've I'm 12345 6.7",
    "x  y  z　 w\x85 v\x1c u▁ t᠎ s",
    "é🍺 👩‍👩‍👧 日本語のテキスト。\nПривет, мир! İSTANBUL ß",
    "<|endoftext|> a <|endoftext|>\n </s><s> <unk>",
    "nul\x00byte ﻿ mark � \x0b\x0c\r",
    "w" * 5000,
    " ".join(f"word{i % 997}" for i in range(30_000)),
]

# Names the operators use for output or intermediate columns.
CLASHING_COLUMNS = "row id print findings score content hash rank first n_tokens ids spans payload a.b".split()


def random_texts(
    count: int, parts: Iterable[str], max_parts: int = 12, seed: int = 0
) -> list[str]:
    """Generate `count` texts, each concatenating up to `max_parts` randomly chosen parts."""
    rng, parts = random.Random(seed), list(parts)
    return [
        "".join(rng.choices(parts, k=rng.randrange(max_parts + 1)))
        for _ in range(count)
    ]


def random_prose(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta ri on mel su va ken do li pra",
) -> str:
    """Generate random pseudo-words, varied enough that long n-grams do not repeat by chance."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "documents", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
