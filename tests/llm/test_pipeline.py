"""Tests for the pipeline stages from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tallyhouse.sources.scratch import materialise
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

# Synthetic test data.
RUSSIAN_TEXT = " ".join(
    f"слово{letter} ещё{letter} текст{letter}." for letter in "абвгдежзиклм"
)


def test_each_stage_processes_previous_stage_output(spark, output):
    clean_docs = [
        (n, generate_text(120, n, lang), lang, "small" if n % 5 == 0 else "large")
        for n, lang in enumerate(["en", "de"] * 50)
    ]
    edge_case_docs = [
        (200, " | ".join(words(40, 1))),
        (201, RUSSIAN_TEXT, None),
        (202, clean_docs[0][1].upper()),
        (203, f"Home | About\n{clean_docs[2][1]}\nOne more line."),
        (204, generate_text(120, 204, "de"), None, None),
        (None, generate_text(20_000, 205)),
        clean_docs[4],
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_docs + edge_case_docs),
        "document",
        "language",
        "epoch",
    )
    docs_df.write.parquet(f"{output}/documents.parquet")

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], output), output))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    id_counts = [Counter(row.doc_id for row in result.collect()) for result in results]
    low_quality, wrong_language, duplicates, downsampled, dropped_in_packing = (
        a - b for a, b in zip(id_counts, id_counts[1:])
    )
    assert set(low_quality) == {200, *range(300, 300 + len(EDGE_CASE_TEXTS))}
    assert (
        set(wrong_language) == {201}
        and duplicates == Counter([202, 203, 4])
        and not dropped_in_packing
    )
    assert 0 < downsampled.total() < 15
    assert results[1].filter("text LIKE 'Home%' OR n_chars != length(text)").isEmpty()
    assert rows(results[2].filter("doc_id = 204"), "lang") == [("de",)]
    assert rows(corpus_pipeline.run(spark, output)) == rows(results[-1])


def test_mixing_downsamples_only_large_source(spark):
    docs = [
        (n, generate_text(9, n), "en", "small" if n < 20 else "large")
        for n in range(100)
    ]
    mixed_df = corpus_pipeline.mix_to_target(
        spark, create_documents_df(spark, docs), ""
    )
    assert rows(mixed_df.groupBy("source").count()) == [("large", 70), ("small", 20)]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
