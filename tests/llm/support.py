"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that operators use for intermediate or output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_c0 _salt row_id row_text size digest component first group limits kept n_words score dropped line high "
    "hash repeats ids file tie host path rule template part said words start item TEXT a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünïcödé  ΣΊΣΥΦΟΣ İstanbul straße 日本語 🙂🏳️‍🌈 é no\xa0break wide\x85next\x1cfield\x00nul",
    "it's they'RE  we'll   \n\n  12345 3.14 a1b2 --- ...\r\nend \n",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
]


def make_documents_df(rows: Iterable[tuple] = ()) -> DataFrame:
    return make_df(DOCUMENTS_SCHEMA, rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfgjklnpqrvwxz", k=rng.randint(4, 7)))
        for _ in range(length)
    ]


def text(seed: int, length: int) -> str:
    return " ".join(generate_words(seed, length))


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def ascii_lower(content: str | None) -> str:
    return (content or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"create view documents as select * from '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
