"""Quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

A good document with a menu or licence notice loses only that line, while a document made up of
such lines is dropped. Documents are assessed independently, so no shuffle is needed.
"""

import operator
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import null_to_empty, row_as_struct

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = tuple(".!?:;…。！？؟।")
CLOSING_PUNCTUATION = "\"')]}»”’」"
MENU_SEPARATORS = ("|", " » ", " › ", " > ", " · ", " • ")

# Navigation link labels, matched against the whole line.
MENU_ITEMS = frozenset(
    {
        "home",
        "menu",
        "next",
        "previous",
        "log in",
        "sign in",
        "read more",
        "back to top",
    }
)

# Phrases found in legal, consent and browser notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "spdx-license-identifier",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
)
BOILERPLATE_PATTERN = re.compile("|".join(map(re.escape, BOILERPLATE_PHRASES)))

LINE_RULES = ("navigation", "boilerplate", "punctuation")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ASSESSMENT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in COUNT_COLUMNS),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        *((f"{rule}_lines", pa.int64()) for rule in LINE_RULES),
        ("lost_share", pa.float64()),
        ("clean_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters."""

    # A document fails outright if it has too few words, or too many words in repeated n-grams.
    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30
    # A document also fails if cleaning removes more than this fraction of its characters.
    max_lost_share: float = 0.5
    # A line is a menu if its items have at most this many words on average.
    menu_item_words: int = 3
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    notice_words: int = 30
    # A line is noise if it has more than this many symbols or doubled punctuation marks per word.
    marks_per_word: float = 0.5
    # A line without terminal punctuation is a fragment if shorter than fragment_words, or a keyword
    # list if longer than keyword_list_words with no sentence-ending punctuation anywhere.
    fragment_words: int = 8
    keyword_list_words: int = 120


def find_failed_line_rule(line: str, rules: QualityRules) -> str | None:
    """Return the first rule that a stripped, non-empty line fails, or None if it passes."""
    line_bytes = line.encode()
    words = line_bytes.split()
    n_separators = sum(map(line.count, MENU_SEPARATORS))
    if n_separators and len(words) - n_separators <= rules.menu_item_words * (
        n_separators + 1
    ):
        return "navigation"
    if len(words) <= rules.notice_words:
        lowered = line.lower()
        if lowered.strip(".!» ") in MENU_ITEMS:
            return "navigation"
        if BOILERPLATE_PATTERN.search(lowered):
            return "boilerplate"
    if 2 * sum(map(operator.eq, words, words[1:])) > len(words):
        return "boilerplate"
    n_marks = _count_symbols(line_bytes) + line.count("!!") + line.count("??")
    if n_marks > rules.marks_per_word * len(words):
        return "punctuation"
    if line.rstrip(CLOSING_PUNCTUATION).endswith(SENTENCE_ENDS):
        return None
    is_keyword_list = len(words) > rules.keyword_list_words and not any(
        map(line.count, SENTENCE_ENDS)
    )
    return (
        "punctuation" if is_keyword_list or len(words) < rules.fragment_words else None
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for the ``text`` column to every row of ``documents``.

    The added columns overwrite existing columns of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe
      the original text, and ``base_failed`` flags it as too short or too repetitive;
    - ``navigation_lines``, ``boilerplate_lines`` and ``punctuation_lines`` count the lines removed
      by each rule, with duplicates of earlier lines counted as boilerplate;
    - ``clean_text`` is the remaining text, including blank lines, ``lost_share`` is the fraction
      of characters removed, and ``kept`` is whether the document passes.

    Null text is treated as empty and therefore fails. Long texts are not truncated. Only ``text``
    is inspected, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf(from_arrow_schema(ASSESSMENT_SCHEMA))
    def assess(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_assess_text(text.as_py(), rules) for text in texts],
            pa.struct(ASSESSMENT_SCHEMA),
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    assess_udf = assess.asNondeterministic()
    row = row_as_struct(documents, *ASSESSMENT_SCHEMA.names)
    assessed_df = documents.select(
        row.alias("row"), assess_udf(null_to_empty("text")).alias("found")
    )
    return assessed_df.select("row.*", "found.*")


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass, with their original columns and failing lines removed."""
    wrapped_df = documents.select(row_as_struct(documents).alias("document"), "text")
    passed_df = assess_quality(wrapped_df, rules).where("kept")
    cleaned_document = F.col("document").withField("text", F.col("clean_text"))
    return passed_df.select(cleaned_document.alias("document")).select("document.*")


def _assess_text(text: str, rules: QualityRules) -> dict:
    stats = _compute_text_stats(text.encode(), rules.repeat_window)
    n_words = stats["n_words"]
    n_repeated = stats["n_repeat_words"]
    base_failed = (
        n_words < rules.min_words
        or 100 * n_repeated > rules.max_repeated_percent * n_words
    )

    clean_lines = []
    seen = set()
    failure_counts = Counter()
    removed_chars = 0
    total_chars = 0
    for line in text.split("\n"):
        content = line.strip()
        failed_rule = content and (
            "boilerplate" if content in seen else find_failed_line_rule(content, rules)
        )
        seen.add(content)
        total_chars += len(content)
        if failed_rule:
            failure_counts[failed_rule] += 1
            removed_chars += len(content)
        else:
            clean_lines.append(line)
    removed_fraction = removed_chars / total_chars if total_chars else 0.0
    return {
        **stats,
        "base_failed": base_failed,
        "kept": not base_failed and removed_fraction <= rules.max_lost_share,
        **{f"{rule}_lines": failure_counts[rule] for rule in LINE_RULES},
        "lost_share": removed_fraction,
        "clean_text": "\n".join(clean_lines),
    }


def _compute_text_stats(text_bytes: bytes, ngram_size: int) -> dict[str, int]:
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": _count_symbols(text_bytes),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words, ngram_size),
    }


def _count_symbols(text_bytes: bytes) -> int:
    return len(text_bytes) - len(text_bytes.translate(None, SYMBOLS))


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by an n-gram that occurs more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(ngram_size))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return ngram_size + sum(
        min(next_start - start, ngram_size)
        for start, next_start in zip(starts, starts[1:])
    )
