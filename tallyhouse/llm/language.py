"""Language identification by Bayesian fusion of text, markup and hostname signals.

The posterior of a language is proportional to the product of three terms:

- the likelihood of the text;
- the likelihood of the declared language, from a confusion matrix estimated over the whole input,
  so that a template which declares English on every page carries little weight;
- the host prior. It is smoothed hierarchically: host towards domain, domain towards TLD, and TLD
  towards the corpus distribution and the TLD's dominant language.

All counts are soft votes based on the text alone. Each level excludes the votes of the level below
(leave-one-out), so that no text is counted twice or contributes to its own prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.frames import null_to_empty, row_as_struct
from tallyhouse.llm.language_model import UNDETERMINED, TextModel
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

# Country-code TLDs that have one dominant language.
TLDS_BY_LANGUAGE = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Captures the last two labels of a hostname, or the last three for suffixes such as co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]*(?:\.(?:co|com|org|net|ac|gov|edu)(?=\.[a-z]{2}$))?\.[^.]*)$"
)

RESULT_COLUMNS = ("language", "confidence", "text_language", "kept")


@dataclass(frozen=True)
class FusionConfig:
    """Settings for weighting the language signals and filtering rows."""

    # Pseudo-count given to the parent level's prior. Also used to smooth the confusion matrix.
    smoothing: float = 10.0
    # Prior probability that a declared language is correct.
    declared_accuracy: float = 0.9
    # Weight of a TLD's dominant language when interpolating with the corpus distribution.
    customary_share: float = 0.7
    min_confidence: float = 0.65
    # Languages to keep. None keeps every language the model supports.
    wanted: Sequence[str] | None = None


def identify_language(
    df: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Classify each row using its ``text``, ``declared`` language and lowercase ``host``.

    Returns all input columns except ``text``, plus four that overwrite any of the same name:
    ``language``, its posterior ``confidence``, the text-only prediction ``text_language``, and
    ``kept``.

    Null texts and texts without letters are undetermined with confidence 0. Long texts are not
    truncated. Null or unknown declared languages are ignored, and rows without a host are grouped
    as one host. Ties resolve to the undetermined class first, then alphabetically. Duplicate rows
    are each counted and classified. Empty input returns an empty DataFrame.
    """
    languages = F.lit(list(model.languages))
    with temp_workspace(df.sparkSession) as work_dir:
        scored = materialise(_score_rows(df, model), work_dir).withColumn(
            "vote", _softmax("evidence")
        )
        confusion = _build_confusion_matrix(scored, len(model.languages))
        corpus_prior = (confusion.sum(axis=0) + 1) / (
            confusion.sum() + len(model.languages)
        )
        host_priors = materialise(
            _compute_host_priors(
                scored, model.languages, corpus_prior, config, work_dir
            ),
            work_dir,
        )

        declared_log_likelihood = _nested_literal(
            _compute_declaration_log_likelihoods(confusion, config)
        )[F.col("declared")]
        log_prior = F.transform(
            _smooth_votes("host_votes", "vote", "prior", config), lambda p: F.log(p)
        )
        fused = salted_join(
            scored, host_priors, "host", spread_by="evidence"
        ).withColumn(
            "fused",
            F.zip_with(
                F.zip_with("evidence", declared_log_likelihood, _add), log_prior, _add
            ),
        )
        labelled = fused.select(
            "row",
            _most_likely_language("fused", languages).alias("language"),
            F.coalesce(F.array_max(_softmax("fused")), F.lit(0.0)).alias("confidence"),
            _most_likely_language("evidence", languages).alias("text_language"),
        )
        target_languages = (
            model.languages[1:] if config.wanted is None else config.wanted
        )
        passes_filter = F.col("language").isin(*target_languages) & (
            F.col("confidence") >= config.min_confidence
        )
        return checkpoint_result(
            labelled.withColumn("kept", passes_filter).select("row.*", *RESULT_COLUMNS)
        )


def filter_by_language(
    documents: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the documents kept by ``identify_language``, with ``lang`` set to the prediction.

    Uses ``source`` as the host, with no declared language. Other columns are unchanged.
    """
    join_key = F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "key"
    )
    inputs = documents.select(
        join_key, "text", F.col("source").alias("host"), F.lit("").alias("declared")
    )
    predictions = identify_language(inputs, model, config)
    accepted = predictions.filter("kept").select("key", "language").distinct()
    keyed = documents.select(row_as_struct(documents).alias("row"), join_key)
    matched = salted_join(keyed, accepted, "key", counted=predictions)
    relabelled = F.col("row").withField("lang", F.col("language"))
    return matched.select(relabelled.alias("row")).select("row.*")


def _score_rows(df: DataFrame, model: TextModel) -> DataFrame:
    """Compute each row's text log-likelihoods and declared language index (0 if unknown)."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        score_text = TextModel(**broadcast_model.value).evidence
        return pa.array(
            [score_text(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    declared_position = F.array_position(
        F.lit(list(model.languages)), F.col("declared").cast("string")
    )
    return df.select(
        row_as_struct(df, "text", *RESULT_COLUMNS).alias("row"),
        F.regexp_replace(null_to_empty("host"), r"^.*@|\.?(:\d*)?$", "").alias("host"),
        F.greatest(declared_position - 1, F.lit(0)).cast("int").alias("declared"),
        score_texts("text").alias("evidence"),
    )


def _build_confusion_matrix(scored: DataFrame, n_languages: int) -> np.ndarray:
    """Sum the soft votes by declared language (rows) and text language (columns)."""
    confusion = np.zeros((n_languages, n_languages))
    for declared, votes in (
        scored.groupBy("declared").agg(_sum_votes("vote", n_languages)).collect()
    ):
        confusion[declared] = votes
    return confusion


def _compute_declaration_log_likelihoods(
    confusion: np.ndarray, config: FusionConfig
) -> np.ndarray:
    """Return the matrix of log P(declared | language). Row 0 represents no declared language."""
    n_known = len(confusion) - 1
    expected = config.declared_accuracy * np.eye(n_known + 1)[1:]
    expected += (1 - expected.sum(axis=0)) / max(n_known, 1)
    counts = confusion[1:] + config.smoothing * expected
    return np.vstack([np.zeros(n_known + 1), np.log(counts / counts.sum(axis=0))])


def _compute_host_priors(
    scored: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    config: FusionConfig,
    work_dir: str,
) -> DataFrame:
    """Return each host's vote totals and its ``prior``, estimated from all other hosts."""
    n_languages = len(languages)
    host_votes = scored.groupBy("host").agg(
        _sum_votes("vote", n_languages).alias("host_votes")
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    hosts = materialise(host_votes.withColumn("domain", domain), work_dir)
    domains = hosts.groupBy("domain").agg(
        _sum_votes("host_votes", n_languages).alias("domain_votes")
    )
    domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = domains.groupBy("suffix").agg(
        _sum_votes("domain_votes", n_languages).alias("suffix_votes")
    )

    base_prior = F.lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(n_languages)):
        if tlds := TLDS_BY_LANGUAGE.get(language):
            interpolated = corpus_prior + config.customary_share * (
                one_hot - corpus_prior
            )
            base_prior = F.when(F.col("suffix").isin(*tlds), interpolated).otherwise(
                base_prior
            )

    domain_prior = _smooth_votes("suffix_votes", "domain_votes", base_prior, config)
    domains = salted_join(domains, suffixes, "suffix").withColumn("prior", domain_prior)
    host_prior = _smooth_votes("domain_votes", "host_votes", "prior", config).alias(
        "prior"
    )
    return salted_join(hosts, domains, "domain").select(
        "host", "host_votes", host_prior
    )


def _smooth_votes(
    total_votes: str, own_votes: str, parent_prior: ColumnOrName, config: FusionConfig
) -> Column:
    """Return the leave-one-out vote distribution, smoothed towards the parent level's prior."""
    other_votes = F.zip_with(
        total_votes, own_votes, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(
            other_votes, parent_prior, lambda n, prior: n + config.smoothing * prior
        )
    )


def _softmax(logits: str) -> Column:
    return _normalise(
        F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    )


def _normalise(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(weights, F.lit(0.0), _add, divide_by_total)


def _most_likely_language(logits: str, languages: Column) -> Column:
    top_language = F.element_at(
        languages, F.array_position(logits, F.array_max(logits)).cast("int")
    )
    return F.when(F.isnull(logits), UNDETERMINED).otherwise(top_language)


def _sum_votes(votes: str, n_languages: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(votes)[i]), F.lit(0.0)) for i in range(n_languages))
    )


def _nested_literal(matrix: np.ndarray) -> Column:
    return F.array(*map(F.lit, matrix))


def _add(first: Column, second: Column) -> Column:
    return first + second
