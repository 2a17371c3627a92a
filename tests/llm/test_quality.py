"""Tests for line-level cleaning and document quality filtering."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.frames import read_table
from tallyhouse.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    find_failed_line_rule,
)
from tallyhouse.llm.queries import document_quality
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

# Synthetic lines mapped to the rule each one fails, or None if it passes.
LINES = {
    "Home | News | About us | Contact": "navigation",
    "Shop » Lamps » Desk lamps": "navigation",
    "Read more": "navigation",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "buy buy buy buy now.": "boilerplate",
    "win$$$ big### today.": "punctuation",
    "ACT!! NOW!! PLEASE.": "punctuation",
    "Posted on Monday": "punctuation",
    " ".join(words(130, 0)): "punctuation",
    "Yes.": None,
    'She said, "it costs $5 & tax."': None,
    "The shell writes a pipe as | and sends one program's output to the next.": None,
    "A sentence that was cut off after more than eight of its": None,
    "今日は晴れです。": None,
}


@pytest.mark.parametrize("line", LINES, ids=lambda line: line[:20])
def test_line_rules(line):
    assert find_failed_line_rule(line, QualityRules()) == LINES[line]


def test_documents_are_filtered_by_share_lost_in_line_cleaning(spark):
    menu = " | ".join(words(20, 9))
    long_text = generate_text(96, 1)
    short_text = generate_text(12, 2)
    texts = [
        (1, f"{menu}\n{long_text}\n\n{long_text.splitlines()[0]}"),
        (2, f"{menu}\n{short_text}"),
    ]
    long_doc, short_doc = (
        assess_quality(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert (long_doc.kept, long_doc.clean_text) == (True, long_text + "\n")
    assert (
        long_doc.navigation_lines,
        long_doc.boilerplate_lines,
        long_doc.punctuation_lines,
    ) == (1, 1, 0)
    assert (short_doc.base_failed, short_doc.kept, short_doc.clean_text) == (
        False,
        False,
        short_text,
    )
    assert short_doc.lost_share == len(menu) / (len(menu) + len(short_text))


def test_text_counts_match_hand_computed_values(spark):
    text = "a b c d e f g h i\n \né <$>\n \na b c d e f g h i"
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assessed_df = assess_quality(create_documents_df(spark, [(1, text)]))
    assert rows(assessed_df, *metric_columns) == [(20, 22, 3, 1, 18, True)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_docs = [
        (7, generate_text(40, 1)),
        (7, generate_text(40, 1)),
        (None, generate_text(200_000, 2), None, None),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *valid_docs]),
        "found",
        "document",
    )
    assert rows(clean_documents(input_df)) == rows(input_df.filter("n_chars > 100"))
    assessed_df = assess_quality(input_df)
    assert (
        dict(assessed_df.dtypes)["kept"] == "boolean"
        and assessed_df.count() == input_df.count()
    )


def test_quality_filter_agrees_with_sample_labels(spark, sample):
    labeled_df = document_quality(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates_df = (
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    (_, low_quality_rate), (_, high_quality_rate) = rows(pass_rates_df)
    assert low_quality_rate < 0.1 and high_quality_rate > 0.99
