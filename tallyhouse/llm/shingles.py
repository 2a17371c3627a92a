"""Build word shingle sets for batches of texts, represented as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.hashing import mix64

# Base of the polynomial hash over the words of a shingle. Any large odd number works.
WORD_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, each sorted ascending and concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text's set in ``hashes``."""
        return np.cumsum(self.sizes) - self.sizes


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text with no words an empty set.
    """
    word_hashes, offsets = _hash_words(texts)
    shingles = _hash_windows(word_hashes, width)
    sets = [np.empty(0, np.uint64)]
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            hashes = np.sort(shingles[start : end - width + 1])
            sets.append(hashes[is_run_start(hashes)])
        else:
            sets.append(_hash_windows(word_hashes[start:end], max(1, end - start)))
    return ShingleSets(
        np.concatenate(sets), np.array([len(hashes) for hashes in sets[1:]], np.int64)
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Leading or trailing whitespace produces empty strings, which must be dropped.
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return hashes[words.indices.to_numpy()[is_word]], offsets.tolist()


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(0, len(word_hashes) - width + 1)
    window_hashes = word_hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= WORD_WEIGHT
        window_hashes += word_hashes[shift : shift + n_windows]
    return mix64(window_hashes)
