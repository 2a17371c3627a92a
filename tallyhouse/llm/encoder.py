"""Batch text encoding that produces the same token ids as the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries, so each batch is split into words and
each distinct word is encoded once. Common words use ``tiktoken`` with the same merges, which is
several times faster, and the rest fall back to the original tokenizer. Other tokenizer types
encode the full texts directly.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Token ids are serialised as a single binary value of little-endian uint32s.
ID_TYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Printable ASCII and Latin letters, which are classified the same way in every Unicode version.
# Excludes "<" because it starts a special token.
COMMON_WORD_PATTERN = r"^[ \n]?[!-;=-~À-ſ]+$"


class Encoder:
    """A batch encoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := _extract_byte_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. The array must not contain nulls."""
        if self._merger is None:
            return self._encode_each(texts)
        text_offsets, data = _to_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _from_buffers(data, word_offsets, pa.large_string()).dictionary_encode()

        is_common = pc.match_substring_regex(words.dictionary, COMMON_WORD_PATTERN)
        common_ids = self._encode_together(words.dictionary.filter(is_common))
        fallback_ids = self._encode_each(words.dictionary.filter(pc.invert(is_common)))
        inverse_order = pc.sort_indices(
            pc.array_sort_indices(is_common, order="descending")
        )
        encoded_dictionary = pa.concat_arrays([common_ids, fallback_ids]).take(
            inverse_order
        )
        id_offsets, ids = _to_buffers(encoded_dictionary.take(words.indices))
        return _from_buffers(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        return pa.array(
            [np.array(e.ids, ID_TYPE).tobytes() for e in encodings], pa.large_binary()
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode common words in one call. The newline delimiter after each is always one token."""
        offsets, data = _to_buffers(words)
        text = np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        ids = self._merger.encode_to_numpy(text, disallowed_special=()).astype(ID_TYPE)
        preceding_newlines = np.arange(len(words))
        newline_indices = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:] + preceding_newlines + 1
        )
        id_offsets = (
            np.append(0, newline_indices - preceding_newlines) * ID_TYPE.itemsize
        )
        return _from_buffers(np.delete(ids, newline_indices), id_offsets)


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or not expected_pre_tokenizer.items() <= pre_tokenizer.items()
        or not all(map(_stays_in_one_word, config["added_tokens"]))
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


def _stays_in_one_word(special: dict) -> bool:
    is_context_sensitive = (
        special["lstrip"] or special["rstrip"] or special["single_word"]
    )
    characters = set(special["content"])
    return (
        "<" in characters
        and characters.isdisjoint(" \n.,")
        and not is_context_sensitive
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a split pattern match is guaranteed to end.

    Boundaries fall before a space or newline that follows a visible character, and before a comma
    or full stop that follows an ASCII letter. Characters that might be whitespace are skipped.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    prev2_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]
    is_boundary = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (prev2_byte > 0xC2) & (prev2_byte < 0xE0)
    )
    is_boundary &= (next_byte == ord(" ")) | (next_byte == ord("\n"))
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    return is_boundary | (
        is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's zero-based offsets and its contiguous data buffer."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from data and offsets without copying. Inverse of ``_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
