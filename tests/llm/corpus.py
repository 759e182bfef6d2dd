"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "size",
        "keys",
        "key",
        "digest",
        "derived",
        "place",
        "copy",
        "bucket",
        "kind",
        "a.b",
    ),
    *(
        "shard",
        "slot",
        "score",
        "copies",
        "n_tokens",
        "spans",
        "piece_ids",
        "component_id",
        "in_target",
        "toxic",
    ),
)


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", "is", *[f"w{rng.randrange(vocabulary)}"] * 6])
        for _ in range(num_words)
    )


LONG_TEXT = make_text(0, 150_000)

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n", "en", None),
    (4, "One", "en", "web"),
    (5, "Straße été 한국어 😀 𒀀\0 end", "de", "books"),
    (6, "a row that is delivered twice", "en", "books"),
    (6, "a row that is delivered twice", "en", "books"),
    (7, "A ROW that is delivered twice", "en", "web"),
    (-8, LONG_TEXT, "en", "books"),
    (None, "a row without the id", "en", "web"),
    (None, None, None, None),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def preserves_extra_columns(df: DataFrame, *overwritten_columns: str) -> bool:
    table = df.drop("text").toArrow()
    return all(
        set(table[name].to_pylist()) == {"extra"}
        for name in CONFLICTING_COLUMN_NAMES
        if name not in overwritten_columns
    )


def run_documents_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return pa.table(connection.sql(sql))


def area_under_curve(
    positive_scores: Sequence[float], negative_scores: Sequence[float]
) -> float:
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / len(positive_scores) / len(negative_scores)


def make_tokenizer_edge_cases(num_texts: int) -> list[str]:
    """Generate random mixes of whitespace, contractions, special tokens and typically out-of-vocabulary characters."""
    fragments = [
        " ",
        " ",
        "  ",
        " " * 13,
        "\n",
        "\r",
        "\t",
        " ",
        "　",
        "\x85",
        "\0",
        "'s",
        "'ll",
        "'",
        "a",
        "e",
        "th",
    ]
    fragments += [
        "The",
        "ing",
        "é",
        "梦",
        "𒀀",
        "😀",
        ".",
        "-",
        "=",
        "1",
        "٣",
        "<|endoftext|>",
        "<|endof",
        "<s>",
        "<0x41>",
    ]
    rng = random.Random(num_texts)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(num_texts)
    ]
