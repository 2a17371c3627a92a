"""Input directory fixtures for the corpus jobs."""

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    create_documents_df,
    generate_text,
)

# Synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/en/",
    "HTTP://WWW.Example.NET/en/1?x=://y#z",
    "http://example.net",
    "http://example.net/EN/",
    "http://notexample.com/de/1",
    "http://a.example.com/de/#top",
    "x://É.org/fr/a\nb",
    "http://user@example.net:80/en/",
    "http://net?/en/",
    "://",
]


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write documents and pages with nulls, duplicates, unusual characters and a very long text."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 0),
        "a b c d " * 30,
        "x y.\n \nx y.\n \nx y. ",
    ]
    texts += [
        generate_text(200 + extra, seed)
        for seed in range(1, 9)
        for extra in (0, 0, 12, 24, 96)
    ]
    labels = [("en", "web"), ("en", None), (None, "books")]
    rows = [
        (doc_id, text, *labels[doc_id % 3]) for doc_id, text in enumerate(texts, -3)
    ]
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    html = [*texts, "é" * 499 + "x", "é" * 499 + "x", "é" * 500, "é" * 500]
    pages = [
        (page_id, EDGE_CASE_URLS[page_id % len(EDGE_CASE_URLS)], page)
        for page_id, page in enumerate(html)
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty documents and pages tables."""
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    create_documents_df(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(data_dir / "pages.parquet")
    )
    return str(data_dir)
