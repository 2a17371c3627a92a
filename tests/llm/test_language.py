"""Tests for language identification. All hostnames are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import web
from tallyhouse.llm.frames import read_table
from tallyhouse.llm.language import FusionConfig, identify_language, filter_by_language
from tallyhouse.llm.language_model import fit_text_model
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")

# A word that appears in the training data of all three languages.
SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (seed, f"{generate_text(100, seed, lang)} {SHARED_WORD} {SHARED_WORD}", lang)
        for lang in ("en", "de", "fr")
        for seed in range(20)
    ]
    return fit_text_model(
        create_documents_df(spark, [*training_rows, (1, None, "xx"), (2, "abc", None)]),
        15,
    )


def evidence(spark, input_rows):
    return spark.createDataFrame(
        input_rows, "name string, text string, declared string, host string"
    )


def make_host_documents(
    lang: str, declared_lang: str | None, host: str, count: int = 30
) -> list[tuple]:
    return [
        (None, generate_text(40, 100 + seed, lang), declared_lang, host)
        for seed in range(count)
    ]


def test_each_signal_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    cases = [
        ("markup", SHARED_WORD, "fr", "one.test"),
        ("suffix", SHARED_WORD, None, "user@lamps.de:8080"),
        ("host", SHARED_WORD, None, "a.mixed.example"),
        ("other host", SHARED_WORD, None, "b.mixed.example"),
        ("domain", SHARED_WORD, None, "new.shop.co.zz"),
        ("clear", generate_text(40, 7, "en"), "de", "a.mixed.example"),
    ]
    background_rows = [
        *make_host_documents("de", "de", "a.mixed.example"),
        *make_host_documents("en", "en", "b.mixed.example"),
        *make_host_documents("fr", "fr", "old.shop.co.zz"),
        *make_host_documents("en", "en", "another.co.zz"),
    ]
    result_df = identify_language(
        evidence(spark, cases + background_rows), model
    ).dropna(subset="name")
    assert dict(rows(result_df, "name", "language")) == {
        "markup": "fr",
        "suffix": "de",
        "host": "de",
        "other host": "en",
        "domain": "fr",
        "clear": "en",
    }


def test_posterior_is_product_of_likelihood_and_smoothed_prior(spark, model):
    input_rows = [
        ("probe", SHARED_WORD, None, "a.test"),
        *make_host_documents("fr", None, "a.test", 4),
    ]
    input_rows += make_host_documents("de", None, "b.other", 6)
    log_likelihoods = np.array([model.evidence(text) for _, text, _, _ in input_rows])
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    corpus_prior = (text_probs.sum(axis=0) + 1) / (len(input_rows) + 4)
    posterior = text_probs[0] * (text_probs[1:5].sum(axis=0) + 10 * corpus_prior)
    probe = (
        identify_language(evidence(spark, input_rows), model)
        .filter("name = 'probe'")
        .first()
    )
    assert probe.confidence == pytest.approx(posterior.max() / posterior.sum())


def test_language_declared_by_every_page_has_low_weight(spark, model):
    def get_confidence(get_declared_lang) -> float:
        background_rows = [
            row
            for lang in model.languages[1:]
            for row in make_host_documents(lang, get_declared_lang(lang), lang)
        ]
        input_df = evidence(
            spark, [("probe", SHARED_WORD, "en", "new"), *background_rows]
        )
        return (
            identify_language(input_df, model)
            .filter("name = 'probe'")
            .first()
            .confidence
        )

    assert (
        get_confidence(lambda lang: "en")
        < 0.55
        < 0.9
        < get_confidence(lambda lang: lang)
    )


def test_handles_edge_case_rows_and_unknown_languages(spark, model):
    unknown_texts = [
        None,
        "",
        "12 345 !?",
        "Это предложение написано по-русски",
        "日本語の文です",
    ]
    input_rows = [("und", text, "en", None) for text in unknown_texts]
    input_rows += [("de", generate_text(100_000, 1, "de"), "tlh", None)]
    input_rows += [("fr", generate_text(9, 1, "fr"), None, "")] * 2
    input_df = with_conflicting_columns(
        evidence(spark, input_rows), "vote", "prior", "language"
    )
    result_df = identify_language(input_df, model, FusionConfig(wanted=["de"]))
    assert rows(result_df, "name", "language", "kept", "vote") == sorted(
        (name, name, name == "de", "mine") for name, *_ in input_rows
    )
    untrained_model = fit_text_model(create_documents_df(spark, []))
    assert set(
        rows(identify_language(input_df, untrained_model), "language", "kept")
    ) == {("und", False)}


def test_filter_assigns_language_per_row_despite_null_and_duplicate_ids(spark, model):
    german = generate_text(40, 1, "de")
    french = generate_text(40, 2, "fr")
    documents = [
        *[(1, german)] * 30,
        (1, french),
        (None, french, None, None),
        (2, None),
        (3, "123"),
    ]
    filtered_df = filter_by_language(
        with_conflicting_columns(create_documents_df(spark, documents), "language"),
        model,
    )
    expected = [*[(1, "de", "mine")] * 30, (1, "fr", "mine"), (None, "fr", "mine")]
    assert rows(filtered_df, "doc_id", "lang", "language") == sort_rows(expected)


def test_duplicates_do_not_cause_rare_language_to_be_undersampled(spark):
    documents = [(seed, generate_text(20, seed, "en"), "en") for seed in range(200)]
    documents += [(seed, generate_text(20, seed, "fr"), "fr") for seed in range(12)]
    duplicates_df = (
        create_documents_df(spark, documents[-1:])
        .crossJoin(spark.range(20_000))
        .drop("id")
    )
    baseline_model = fit_text_model(create_documents_df(spark, documents), 15)
    model_with_duplicates = fit_text_model(
        create_documents_df(spark, documents).union(duplicates_df), 15
    )
    assert (
        model_with_duplicates.languages
        == baseline_model.languages
        == ("und", "en", "fr")
    )
    assert np.array_equal(model_with_duplicates.log_ratios, baseline_model.log_ratios)


def test_held_out_accuracy_on_sample_data(spark, sample):
    documents_df = read_table(spark, sample, "documents")
    model = fit_text_model(documents_df.filter("doc_id % 2 = 0"))
    held_out_df = documents_df.filter("doc_id % 2 = 1").selectExpr(
        "*", "source AS host", "NULL AS declared"
    )
    accuracy = F.avg(((F.col("language") == F.col("lang")) & F.col("kept")).cast("int"))
    assert identify_language(held_out_df, model).agg(accuracy).first()[0] > 0.98


def test_extracts_declared_language_and_visible_text_from_html(spark):
    html = (
        "<HTML xml:lang='pt-BR'><title>No</title><script>x='</p>'</script><nav>No</nav>"
        "<p>a &lt; b &amp;lt; <b>c</b><br>1 < 2<!-- open"
    )
    result_df = spark.range(1).select(
        web.extract_declared_language(F.lit(html)),
        web.extract_visible_text(F.lit(html)),
    )
    assert tuple(result_df.first()) == ("pt", "\na < b &lt; c\n1 < 2")
