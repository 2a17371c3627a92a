"""Corpus processing jobs. Each applies one operator to full tables in an input directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars) and ``pages`` (page_id, url,
html), stored as Parquet files or directories named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import packing, shards, warc, web
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from tallyhouse.llm.language import identify_language
from tallyhouse.llm.language_model import fit_text_model
from tallyhouse.llm.mixing import MixTarget, mix_sources
from tallyhouse.llm.quality import ASSESSMENT_SCHEMA, QualityRules, assess_quality
from tallyhouse.llm.url_filter import RESULT_COLUMNS, Rule, classify_urls
from tallyhouse.sources.scratch import make_unique_path, get_checkpoint_dir

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Hostname keywords that indicate gambling, drug, pornography or advertising sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "spam",
    "ads",
)

# The most uniform mix that preserves the corpus size and samples no source more than 1.25 times.
FLAT_MIX = MixTarget(max_repeats=1.25)

CLOSE_DUPLICATE_CONFIG = SimilarityConfig(words=3, percent=90)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few 2,048-token sequences as possible and return piece placements."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model fit on the document labels.

    Pages also supply their declared language and host. Documents use their source as the host.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web.extract_host("url").alias("host"),
        web.extract_declared_language("html").alias("declared"),
        web.extract_visible_text("html").alias("text"),
    )
    texts_df = documents.selectExpr("doc_id", "source AS host", "text")
    combined_df = texts_df.unionByName(pages, allowMissingColumns=True)
    features_df = combined_df.select("doc_id", "page_id", "host", "declared", "text")
    return identify_language(features_df, fit_text_model(documents))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the captures."""
    folder = output_dir or make_unique_path(get_checkpoint_dir(spark))
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.list_captures(warc.read_archives(spark, folder))


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order, then read back the sequences."""
    folder = output_dir or make_unique_path(get_checkpoint_dir(spark))
    shards.write_shards(
        read_table(spark, data_dir, "documents"), folder, rereadable=True
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    contents = shards.read_index(spark, folder).groupBy("slot")
    contents = contents.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces["doc_id"].alias("doc_ids")
    )
    # Force a sort-merge join. Spark would estimate the size of the sequences from the shard list
    # and broadcast them all.
    sequences_df = packing.replace_ids_with_checksum(
        shards.read_sequences(spark, folder)
    ).hint("merge")
    return sequences_df.join(contents, "slot")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the static rules, falling back to its URL template."""
    classified_df = classify_urls(
        label_pages(read_table(spark, data_dir, "pages")), URL_RULES
    )
    return classified_df.select("page_id", *RESULT_COLUMNS)


def mixed_documents(
    spark: SparkSession, data_dir: str, target: MixTarget = FLAT_MIX
) -> DataFrame:
    """Resample documents to upweight small sources, returning one row per sampled copy."""
    return mix_sources(read_table(spark, data_dir, "documents"), target)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics, pass/fail result and cleaned text for each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(documents).select("doc_id", *ASSESSMENT_SCHEMA.names)


def close_copy_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = CLOSE_DUPLICATE_CONFIG,
) -> DataFrame:
    """Group near-duplicate documents, by default at 90% Jaccard similarity of 3-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity
    )


def label_pages(pages: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Generate weak labels for an unlabelled crawl, returning ``page_id``, ``url`` and ``is_bad``.

    A page is bad if its host contains a spam keyword or its text fails the quality rules. A page
    with no spam keyword and too few words to assess gets a null label.
    """
    texts_df = pages.select(
        "page_id", "url", web.extract_visible_text("html").alias("text")
    )
    is_spam_host = web.extract_host("url").rlike(rf"\b({'|'.join(SPAM_WORDS)})\b")
    is_bad = F.when(is_spam_host, True).when(
        F.col("n_words") >= rules.min_words, ~F.col("kept")
    )
    return assess_quality(texts_df, rules).select(
        "page_id", "url", is_bad.alias("is_bad")
    )
