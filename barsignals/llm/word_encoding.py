"""Word-level text encoding that tokenizes each distinct word once, however often it occurs.

The token IDs match those of whole-text encoding only if the tokenizer never merges across the word boundaries used here.
`WordEncoder.supports` accepts two such types: byte-level BPE with its default regex, and BPE with end-of-word suffixes.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barsignals.llm.batches import flatten_strings, lengths_to_offsets, concat_ranges

_LOWERCASE = {"type": "Lowercase"}
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_KEEP_SPACES_PRETOKENIZERS = [_BYTE_LEVEL | {"use_regex": True}]
_DROP_SPACES_PRETOKENIZERS = [
    {"type": "Split", "pattern": _WORD_PATTERN, "behavior": "Removed", "invert": True},
    _BYTE_LEVEL | {"use_regex": False},
]

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)

# A matching word is a single pre-token, and normalization changes at most its case.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Delimits words that are encoded in one call. It spans a word boundary, so no word can contain it.
_SEPARATOR = "z,"
_WORDS_PER_BATCH = 512

# (flat token IDs, start offset of each word, token count of each word)
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


class WordEncoder:
    """Encode texts word by word. Takes ownership of ``tokenizer``, which must pass `supports` and is modified in place."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_special_tokens([_SEPARATOR])
        self._tokenizer = tokenizer

    @staticmethod
    def supports(tokenizer: Tokenizer) -> bool:
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            _get_component_configs(tokenizer.pre_tokenizer)
            in (_KEEP_SPACES_PRETOKENIZERS, _DROP_SPACES_PRETOKENIZERS)
            and all(
                config in _SUPPORTED_NORMALIZERS
                for config in _get_component_configs(tokenizer.normalizer)
            )
            and tokenizer.token_to_id(_SEPARATOR) is None
            and not any(
                token.lstrip or token.rstrip or token.single_word or token.normalized
                for token in added_tokens
            )
            and all(
                token.content[0] + token.content[-1] == "<>" for token in added_tokens
            )
            and len(
                _words(
                    pa.array([token.content for token in added_tokens], pa.string())
                )[0]
            )
            == len(added_tokens)
        )

    def encode(
        self, arrays: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token IDs and the per-text offsets for each array of texts."""
        dict_encoded, offsets_per_array = _dictionary_encode_words(arrays)
        distinct_words = (
            dict_encoded.chunk(0).dictionary
            if dict_encoded.num_chunks
            else pa.array([], pa.string())
        )
        ids, starts, token_counts = self._encode_distinct(distinct_words)
        position = 0
        for text_offsets in offsets_per_array:
            array_words, position = (
                dict_encoded.slice(position, text_offsets[-1]),
                position + text_offsets[-1],
            )
            indices = pa.chunked_array(
                [chunk.indices for chunk in array_words.chunks], pa.int32()
            ).to_numpy()
            lengths = token_counts.take(indices)
            yield ids.take(
                concat_ranges(starts.take(indices), lengths)
            ), lengths_to_offsets(lengths)[text_offsets]

    def _encode_distinct(self, words: pa.Array) -> _Encoded:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        starts, token_counts = np.empty((2, len(words)), np.int32)
        plain_ids, starts[is_plain], token_counts[is_plain] = self._by_model(
            words.filter(is_plain)
        )
        other_ids, starts[~is_plain], token_counts[~is_plain] = self._by_tokenizer(
            words.filter(~is_plain)
        )
        starts[~is_plain] += len(plain_ids)
        return np.concatenate([plain_ids, other_ids]), starts, token_counts

    def _by_model(self, words: pa.Array) -> _Encoded:
        """Encode plain words directly with the tokenizer's model, since they don't need the full pipeline."""
        if _LOWERCASE in _get_component_configs(self._tokenizer.normalizer):
            words = pc.utf8_lower(words)
        if (
            _get_component_configs(self._tokenizer.pre_tokenizer)
            == _DROP_SPACES_PRETOKENIZERS
        ):
            words = pc.ascii_ltrim_whitespace(words)
        dict_encoded = words.dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        token_offsets = array("q", [0])
        for batch_start in range(0, len(dict_encoded.dictionary), _WORDS_PER_BATCH):
            data, offsets = flatten_strings(
                dict_encoded.dictionary.slice(batch_start, _WORDS_PER_BATCH)
            )
            byte_level_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
            for start, end in pairwise(offsets.tolist()):
                ids.fromlist(
                    [token.id for token in tokenize(byte_level_text[start:end])]
                )
                token_offsets.append(len(ids))
        indices = dict_encoded.indices.to_numpy()
        return (
            np.asarray(ids),
            np.asarray(token_offsets)[indices],
            np.diff(token_offsets)[indices],
        )

    def _by_tokenizer(self, words: pa.Array) -> _Encoded:
        id_batches = [np.empty(0, np.uint32)]
        for batch_start in range(0, len(words), _WORDS_PER_BATCH):
            batch_text = _SEPARATOR.join(
                [
                    *words.slice(batch_start, _WORDS_PER_BATCH).to_numpy(
                        zero_copy_only=False
                    ),
                    "",
                ]
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch_text], add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_batches)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        token_counts = np.diff(ends, prepend=-1) - 1
        return ids, ends - token_counts, token_counts


def _get_component_configs(component) -> list[dict]:
    """Return the config of a normalizer or pre-tokenizer as a list, with one entry per step if it is a sequence."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers", config.get("pretokenizers", [config]))


def _dictionary_encode_words(
    arrays: Sequence[pa.Array],
) -> tuple[pa.ChunkedArray, Sequence[np.ndarray]]:
    """Split each array with `_words` and encode all the words against one shared dictionary."""
    words, offsets_per_array = zip(*map(_words, arrays))
    return pa.chunked_array(words).dictionary_encode(), offsets_per_array


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces, and return the words with per-text offsets into them.

    The offsets are the index of each text's first word, followed by the total word count. Texts are split before
    whitespace that follows a visible character, before punctuation that follows a letter, and between a single
    newline and a letter.
    """
    data, offsets = flatten_strings(texts)
    prev_bytes, curr_bytes = data[:-1], data[1:]
    prev_is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    prev_is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (curr_bytes >= ord("!")) & (curr_bytes <= ord("/"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        prev_is_visible & ((curr_bytes == 0x20) | (curr_bytes == 0x0A))
        | is_letter[:-1] & is_punctuation
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (prev_bytes == 0x0A) & is_letter[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, offsets)
