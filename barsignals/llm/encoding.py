"""Executor-side tokenization: `tokenizers` for ``.json`` files and SentencePiece for ``.model`` files."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barsignals.llm.batches import Batches, limit_batch_bytes, lengths_to_offsets
from barsignals.llm.word_encoding import WordEncoder

# Number of batches (about 1 MB each) per group. Each distinct word is encoded only once per group.
_BATCHES_AT_ONCE = 40
_WORD_START = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast to the executors."""

    content: Broadcast[bytes]
    is_json: bool

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Vocabulary:
        """Read the file ``name`` in ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
        if not name.endswith((".json", ".model")):
            raise ValueError(
                f"{name} is neither a tokenizers (.json) nor a SentencePiece (.model) file"
            )
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            return cls(
                spark.sparkContext.broadcast(file.read()), name.endswith(".json")
            )

    def encoder(self) -> HuggingFaceEncoder | SentencePieceEncoder:
        """Create an encoder for use in a task. It is single-threaded because Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (HuggingFaceEncoder if self.is_json else SentencePieceEncoder)(
            self.content.value
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield the input rows in small batches, each with the flattened token IDs of ``text`` and their offsets."""
        batches = iter(batches)
        for first_batch in batches:
            yield from self.encoder().encode(chain([first_batch], batches))
        # The Python worker is reused, so release memory that later stages need for their shuffles.
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class SegmentedText:
    """A text's token count (``n_tokens``) and the boundaries at which tokenization restarts independently.

    For each boundary, ``position`` is its character offset, ``before`` is the number of preceding tokens and
    ``token`` is the ID of the next token.
    """

    n_tokens: int
    position: np.ndarray
    before: np.ndarray
    token: np.ndarray

    @classmethod
    def at(
        cls,
        boundaries: list[int],
        ids: list[int],
        get_char_offset: Callable[[int], int],
    ) -> SegmentedText:
        columns = (
            [get_char_offset(index) for index in boundaries],
            boundaries,
            [ids[index] for index in boundaries],
        )
        return cls(len(ids), *(np.array(column, np.int64) for column in columns))


class HuggingFaceEncoder:
    """Encodes text without adding special tokens, truncating or padding."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._loaded: Tokenizer | None = None

    @property
    def longest_special(self) -> int:
        return max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        tokenizer = self._load()
        if WordEncoder.supports(tokenizer):
            word_encoder = WordEncoder(tokenizer)
            for group in batched(limit_batch_bytes(batches, "text"), _BATCHES_AT_ONCE):
                for batch, encoded in zip(
                    group, word_encoder.encode([batch["text"] for batch in group])
                ):
                    yield batch, *encoded
        else:
            for batch in limit_batch_bytes(batches, "text"):
                encodings = tokenizer.encode_batch_fast(
                    batch["text"].to_pylist(), add_special_tokens=False
                )
                yield batch, *_flatten_token_ids(
                    [encoding.ids for encoding in encodings]
                )

    def segment(self, text: str, skipped: range) -> SegmentedText:
        """Segment ``text`` at pre-token boundaries, which merges never cross, excluding ``skipped`` positions."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)

        def get_char_offset(index: int) -> int:
            return encoding.token_to_chars(index)[0]

        get_word = encoding.token_to_word
        candidates = _iter_unskipped_tokens(skipped, len(encoding), get_char_offset)
        boundaries = [
            index for index in candidates if get_word(index) != get_word(index - 1)
        ]
        return SegmentedText.at(boundaries, encoding.ids, get_char_offset)

    @property
    def _tokenizer(self) -> Tokenizer:
        self._loaded = self._loaded or self._load()
        return self._loaded

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePieceEncoder:
    """Encodes text without BOS or EOS tokens."""

    longest_special = 0

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = [
            self._model.id_to_piece(index) for index in range(self._model.vocab_size())
        ]
        splits_on_spaces = not any(
            _WORD_START in piece.lstrip(_WORD_START) for piece in pieces
        )
        self._opens_word = np.array(
            [splits_on_spaces and piece.startswith(_WORD_START) for piece in pieces]
        )
        self._is_space = np.array([piece.endswith(_WORD_START) for piece in pieces])

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in limit_batch_bytes(batches, "text"):
            yield batch, *_flatten_token_ids(
                self._model.encode(batch["text"].to_pylist(), num_threads=1)
            )

    def segment(self, text: str, skipped: range) -> SegmentedText:
        """Segment ``text`` at spaces that follow a word, provided no vocabulary piece spans such a space."""
        encoding = self._model.encode(text, out_type="offset_mapping")

        def get_char_offset(index: int) -> int:
            return encoding["offsets"][index][0]

        ids = encoding["ids"]
        candidates = _iter_unskipped_tokens(skipped, len(ids), get_char_offset)
        boundaries = [
            i
            for i in candidates
            if self._opens_word[ids[i]] and not self._is_space[ids[i - 1]]
        ]
        return SegmentedText.at(boundaries, ids, get_char_offset)


def _iter_unskipped_tokens(
    skipped: range, n_tokens: int, get_char_offset: Callable[[int], int]
) -> Iterator[int]:
    """Iterate over token indices, excluding the first token and any that start at a ``skipped`` position."""
    indices = range(1, n_tokens)
    low = bisect_left(indices, skipped.start, key=get_char_offset)
    return chain(
        indices[:low],
        indices[bisect_left(indices, skipped.stop, low, key=get_char_offset) :],
    )


def _flatten_token_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        np.array([len(ids) for ids in id_lists])
    )
