"""Shared test data and assertions for the corpus tests. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logloom.llm.text_blocks import TextBlock, iter_text_blocks

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Text fragments that cover every tokenizer rule and every kind of whitespace.
FRAGMENTS = (
    *(
        "a",
        "The",
        "word",
        "ing",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "é",
        "e\u0301",
        "\u0301",
        "語",
        "🙂",
        "7",
        "2025",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c"),
    *("\x85", "\xa0", "\u2003", "\u3000"),
    *(".", ",", "!!", "$$$", "|", "'", "'s", "'re", "'ll", "'R", "\x00", "-" * 40),
    *("<|endoftext|>", "<|startoftext|>", "<|end", "<|ENDOFTEXT|>"),
)


def random_words(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def random_fragment_text(seed: int, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


def edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows with nulls in each column, empty, blank and long texts, and duplicate ids/rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n", None),
        (None, "a text without an id", "b"),
        (None, None, None),
        (4, random_words(4, 30), "b"),
        (4, random_words(4, 30), "b"),
        (4, random_words(5, 30), "b"),
        (-(2**63), random_words(6, 6000), "c"),
        *((10 + seed, random_fragment_text(seed, 60), "c") for seed in range(20)),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output and internal columns, plus one with a dot."""
    clashing_names = (
        *names,
        "row",
        "key",
        "size",
        "sequence_no",
        "block_no",
        "_slice",
        "odd.name",
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing_names))


def make_text_block(texts: Sequence[str]) -> TextBlock:
    (block,) = iter_text_blocks(pa.array(texts, pa.string()), 1 << 30)
    return block


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or "*")).collect()))


def assert_matches_sql(result: DataFrame, sql: str, **tables: str | pa.Table) -> None:
    """Assert that ``result`` matches a DuckDB query over Parquet files or Arrow tables.

    Only the columns that the query returns are compared.
    """
    with duckdb.connect() as connection:
        for name, table in tables.items():
            relation = (
                connection.read_parquet(table) if isinstance(table, str) else table
            )
            connection.register(name, relation)
        expected = connection.sql(sql)
        assert collect_multiset(result, *expected.columns) == Counter(
            expected.fetchall()
        )
