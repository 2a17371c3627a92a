"""Hashed byte n-gram model that scores the likelihood of a text in each language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import top_k_per_group

# Class for texts that match no known language. Its n-gram distribution is uniform.
UNDETERMINED = "und"

NGRAM_ORDERS = (2, 3, 4)
CELL_BITS = 17
CELLS = 1 << CELL_BITS

# Fraction of each language's probability mass that is spread uniformly over all n-grams.
SMOOTHING_WEIGHT = 0.05

# Limits the size of the model, which is broadcast and takes 0.5 MB per language.
MAX_LANGUAGES = 512

# Oversample because sampling variance and approximate counts may yield too few examples.
OVERSAMPLING_FACTOR = 2

# Long texts are scored in chunks of this many n-grams.
NGRAMS_PER_STEP = 1 << 15

# Map ASCII non-letters to spaces, since they do not help distinguish languages.
LETTERS_ONLY = bytes(
    b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class TextModel:
    """Log-probability ratios against the uniform distribution, per hash bucket and language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray | None:
        """Return per-language log-likelihoods up to a constant, or None if there are no letters.

        Overlapping n-grams count each byte several times, so the scores are divided by that
        factor to make them comparable with other signals.
        """
        if not text or not any(map(str.isalpha, text)):
            return None
        buckets = hash_ngrams(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(buckets), NGRAMS_PER_STEP):
            chunk = buckets[start : start + NGRAMS_PER_STEP]
            total += np.ones(len(chunk), np.float32) @ self.log_ratios.take(
                chunk, axis=0
            )
        return total / sum(NGRAM_ORDERS)


def fit_text_model(labelled: DataFrame, examples_per_language: int = 500) -> TextModel:
    """Fit a model on ``text`` and ``lang``, with up to ``examples_per_language`` rows per language.

    The texts with the smallest hashes are selected, so the sample is independent of row order.
    Rows with a null or empty label or text are skipped. If there are no examples, the model
    contains only the undetermined class.
    """
    valid_df = labelled.select("lang", "text").filter(
        ~F.col("lang").isin("", UNDETERMINED)
    )
    examples = _sample_examples(valid_df.filter("text != ''"), examples_per_language)

    def fit_language(key: tuple, group: pa.Table) -> pa.Table:
        counts = np.zeros(CELLS)
        for text in group["text"]:
            np.add.at(counts, hash_ngrams(text.as_py()), 1.0)
        ratios = (1 - SMOOTHING_WEIGHT) * CELLS * counts / max(
            counts.sum(), 1
        ) + SMOOTHING_WEIGHT
        return pa.table(
            {"lang": key, "model": [np.log(ratios).astype("<f4").tobytes()]}
        )

    models = examples.groupBy("lang").applyInArrow(
        fit_language, "lang string, model binary"
    )
    model_rows = sorted(models.collect())
    columns = [
        np.zeros(CELLS, np.float32),
        *(np.frombuffer(row.model, "<f4") for row in model_rows),
    ]
    return TextModel(
        (UNDETERMINED, *(row.lang for row in model_rows)), np.column_stack(columns)
    )


def _sample_examples(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Select the texts with the smallest hashes per language, prefiltering to limit the shuffle."""
    text_hash = F.xxhash64("text")
    # Duplicate texts have the same hash, so they must be counted only once.
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; it should hold language codes"
        )
    fractions = (
        F.when(F.col("lang") == lang, OVERSAMPLING_FACTOR * sample_size / n_texts)
        for lang, n_texts in lang_counts
    )
    sampled = labelled.filter(
        text_hash / 2.0**64 + 0.5 <= F.coalesce(*fractions, F.lit(0.0))
    )
    return top_k_per_group(sampled.distinct(), ["lang"], sample_size, text_hash)


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of each byte n-gram of the lowercased, space-delimited words."""
    normalised = b" ".join(
        [b"", *text.lower().encode().translate(LETTERS_ONLY).split(), b""]
    )
    data = window = np.frombuffer(normalised, np.uint8).astype(np.uint32)
    ngrams = []
    for order in range(2, max(NGRAM_ORDERS) + 1):
        window = (window[:-1] << 8) | data[order - 1 :]
        if order in NGRAM_ORDERS:
            ngrams.append(window)
    # Knuth's multiplicative hash.
    return (np.concatenate(ngrams) * np.uint32(2654435761)) >> (32 - CELL_BITS)
