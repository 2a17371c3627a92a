"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Null, empty and blank texts, every kind of whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words  ",
    "a\u00a0b\u2003c \x1c d\x85e \u2028 f\u3000 g",
    "Größe ÉTÉ été 日本語 🙂🙂 e\u0301 \x00 end",
    "it's  we'll, I'd. 3.14,\n\n\n x\r\n y <|endoftext|> z<|endoftext|>.",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "rank",
    "lot",
    "bucket",
    "tokens",
    "key",
    "size",
    "_salt",
    "a.b",
)

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "sh", "ly", "ou", "ea", "nd", "ow"),
    "de": ("sch", "ung", "ein", "keit", "ü", "pf", "tz", "ge", "ß", "ach"),
    "fr": ("eau", "é", "oi", "que", "aux", "ç", "ment", "è", "elle", "ier"),
}


def words(num_words: int, seed: int, lang: str = "en") -> list[str]:
    """Generate pseudo-words from syllables typical of ``lang``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate a text of ``num_words`` words, with one sentence of up to 12 words per line."""
    word_list = words(num_words, seed, lang)
    return "\n".join(
        " ".join(word_list[i : i + 12]) + "." for i in range(0, num_words, 12)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_matches_sql_projection(
    result_df: DataFrame, data_dir: str, query: str
) -> None:
    """Assert that a DataFrame matches a DuckDB query on the columns that the query returns."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    expected = connection.sql(query)
    assert_same_rows(result_df.select(*expected.columns).collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
