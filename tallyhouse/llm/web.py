"""URL and HTML parsing expressions used by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.frames import null_to_empty

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)

# Matches comments and boilerplate elements. If unclosed, the match runs to the end of the page.
NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
)
BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:p|br|div|h[1-6]|li|tr|article|section|blockquote|pre)\b[^<>]*>"
)
ANY_TAG_PATTERN = r"<[A-Za-z/!][^<>]*>"
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def extract_host(url: ColumnOrName) -> Column:
    """Return the ASCII-lowercased host after the first ``://``, or an empty string if absent."""
    host = F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Return the URL path without the query or fragment, or an empty string if absent."""
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def extract_declared_language(html: ColumnOrName) -> Column:
    """Return the ``<html>`` element's language code without its region, or null if absent."""
    return F.nullif(
        F.lower(F.regexp_extract(html, DECLARED_LANGUAGE_PATTERN, 1)), F.lit("")
    )


def extract_visible_text(html: ColumnOrName) -> Column:
    """Strip markup and boilerplate from a page, separating block elements with newlines."""
    text = F.regexp_replace(null_to_empty(html), NON_CONTENT_PATTERN, "")
    text = F.regexp_replace(
        F.regexp_replace(text, BLOCK_TAG_PATTERN, "\n"), ANY_TAG_PATTERN, ""
    )
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
