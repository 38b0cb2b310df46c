"""Tests for token counting and sequence packing against reference tokenizers run on whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barsignals.llm import queries
from barsignals.llm.deficits import PARTS, RoundSchedule, allocate_quanta
from barsignals.llm.encoding import HuggingFaceEncoder, Vocabulary
from barsignals.llm.packing import SequencePacker
from barsignals.llm.token_counts import count_tokens
from tests.llm.corpora import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"
EDGE_CASE_FRAGMENTS = [
    *"asSz,.'!#/- \n\n\t19éΣ漢🙂<|\u00a0\u0301\u0085\u3000",
    "'ll",
    "z,",
    "  ",
    "<|endoftext|>",
    " the",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def generate_edge_case_texts(count, max_fragments):
    rng = random.Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_whole_text_encoding(name):
    texts = generate_edge_case_texts(3000, 30) + [
        f"{chr(code)}x a{chr(code)} \n{chr(code)}\n" for code in range(1, 0x900)
    ]
    [(_, ids, offsets)] = HuggingFaceEncoder(
        Path(get_tokenizer_path(name)).read_bytes()
    ).encode([pa.record_batch({"text": texts})])
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(name, texts)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
def test_chunked_token_counts_match_whole_text_counts(spark, name):
    unsplittable_texts = [
        "a" * 3000,
        " " * 2000 + "x",
        f"{generate_prose(1)} {'7' * 900}{'é' * 700} {generate_prose(2)}",
        "漢字" * 700,
    ]
    rows = (
        list(
            enumerate(
                generate_edge_case_texts(60, 900)
                + unsplittable_texts
                + ["<|endoftext|>" * 200]
            )
        )
        + make_edge_case_rows()
    )
    counts = count_tokens(
        make_documents_df(spark, rows),
        Vocabulary.load(spark, name),
        chunk_chars=400,
        overlap=40,
    ).collect()
    reference_ids = get_reference_token_ids(name, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, reference_ids)
    ]
    assert sort_rows(row[:3] for row in counts) == sort_rows(expected)
    chunk_counts = {row.doc_id: row.n_chunks for row in counts}
    assert chunk_counts[9006] > 300 and chunk_counts[60] == 1


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    doc_ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    token_counts = [
        len(token_ids) for token_ids in get_reference_token_ids(BYTE_LEVEL, texts)
    ]
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text, n_tokens in zip(doc_ids, texts, token_counts)
    ]
    assert sort_rows(
        queries.token_counts(spark, data_dir).drop("n_chunks")
    ) == sort_rows(expected)


@settings(max_examples=80, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(1, 50)), min_size=1, max_size=5),
    st.integers(2, 20),
)
def test_token_positions_match_sequential_deficit_round_robin(queues, round_tokens):
    totals, weights = map(np.array, zip(*queues))
    remaining = totals.copy()
    deficits = np.zeros(len(totals), int)
    stream = []
    while remaining.any():
        deficits += allocate_quanta(np.where(remaining > 0, weights, 0), round_tokens)
        for queue in np.flatnonzero(remaining):
            n_dequeued = min(deficits[queue] // PARTS, remaining[queue])
            stream += [queue] * n_dequeued
            deficits[queue] -= n_dequeued * PARTS
            remaining[queue] -= n_dequeued

    schedule = RoundSchedule.plan(totals, weights, round_tokens)
    for queue, total in enumerate(totals):
        starts, positions = schedule.turns(queue, total // 3, total)
        token_positions = np.repeat(
            positions - starts, np.diff(starts, append=total)
        ) + np.arange(total // 3, total)
        assert (
            token_positions.tolist()
            == np.flatnonzero(np.array(stream) == queue)[total // 3 :].tolist()
        )


def assert_contiguous(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


def test_every_window_matches_mixture_until_a_source_is_exhausted(scaled_spark):
    rows = [
        (n, generate_prose(n, 5 + n % 90), ("web", "web", "books", None)[n % 4])
        for n in range(240)
    ]
    mixture = {"web": 0.5, "books": 0.37, None: 0.13}
    packer = SequencePacker(
        Vocabulary.load(scaled_spark, WORD_LEVEL),
        window=100,
        mixture=mixture,
        lane_tokens=20,
    )
    pieces = packer.pieces(
        make_documents_df(scaled_spark, rows, SCHEMA_WITH_SOURCE)
    ).collect()
    assert_contiguous(pieces, 100)
    assert sort_rows(pieces) == sort_rows(
        packer.pieces(
            make_documents_df(scaled_spark, rows[::-1], SCHEMA_WITH_SOURCE).repartition(
                2
            )
        )
    )

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    books_end, web_end = (
        max(n for n, source in token_counts if source == name)
        for name in ("books", "web")
    )
    assert 50 < books_end < web_end
    assert all(
        abs(token_counts[n, source] - 100 * share) <= 2
        for n in range(books_end)
        for source, share in mixture.items()
    )
    assert all(
        abs(token_counts[n, "web"] - 100 * 50 / 63) <= 2
        for n in range(books_end + 2, web_end)
    )


def test_shared_queue_preserves_source_proportions_in_every_window(scaled_spark):
    sources = [None, *(f"site{n}" for n in range(1, 200))]
    rows = [
        (n, generate_prose(n, 80 + n % 200 // 4), sources[n % 200]) for n in range(400)
    ]
    packer = SequencePacker(Vocabulary.load(scaled_spark, WORD_LEVEL), lane_tokens=300)
    pieces = packer.pieces(
        make_documents_df(scaled_spark, rows, SCHEMA_WITH_SOURCE)
    ).collect()
    assert_contiguous(pieces, 4096)

    token_counts = Counter()
    source_totals = Counter()
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        token_counts[piece.sequence_id, piece.source] += piece.length
        source_totals[piece.source] += piece.length
    assert ids_by_doc == {
        n: [*token_ids, 2]
        for n, token_ids in enumerate(
            get_reference_token_ids(WORD_LEVEL, [row[1] for row in rows])
        )
    }
    expected_counts = np.array(
        [4096 * source_totals[source] / source_totals.total() for source in sources]
    )
    errors = (
        np.array(
            [
                [token_counts[n, source] for source in sources]
                for n in range(source_totals.total() // 4096)
            ]
        )
        - expected_counts
    )
    # Only the few turns at a round boundary can shift into the adjacent window, where the error cancels out.
    assert (abs(errors) > 2).sum(axis=1).max() <= 6
    assert (abs(errors.cumsum(axis=0)) <= expected_counts + 2).all()


def test_edge_case_rows_are_fully_packed_and_sequences_are_padded(spark):
    rows = [
        (doc_id, text, [None, "", "a", "b", "c"][n % 5])
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    packer = SequencePacker(
        Vocabulary.load(spark, WORD_LEVEL),
        window=1000,
        max_queues=2,
        windows_per_round=3,
    )
    pieces_df = packer.pieces(make_documents_df(spark, rows, SCHEMA_WITH_SOURCE))
    pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_contiguous(pieces, 1000)

    reference_ids = get_reference_token_ids(WORD_LEVEL, [row[1] for row in rows])
    expected = Counter(
        (row[0], *token)
        for row, token_ids in zip(rows, reference_ids)
        for token in enumerate([*token_ids, 2])
    )
    packed_tokens = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(packed_tokens) == expected
    stream = [
        token
        for row in sorted(packer.sequences(pieces_df).collect())
        for token in row.input_ids
    ]
    assert stream == [token for *_, token in packed_tokens] + [0] * (
        -len(packed_tokens) % 1000
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packer = SequencePacker(Vocabulary.load(spark, WORD_LEVEL), window=16)
    [sequence] = packer.sequences(
        packer.pieces(make_documents_df(spark, [(n, None) for n in range(4)]))
    ).collect()
    assert (sequence.input_ids, sequence.piece_offsets) == ([2, 2, 2, 2], [0, 1, 2, 3])


def test_empty_table_has_no_counts_or_pieces(spark):
    vocabulary = Vocabulary.load(spark, WORD_LEVEL)
    docs_df = make_documents_df(spark, [])
    assert (
        count_tokens(docs_df, vocabulary).collect()
        == SequencePacker(vocabulary).pieces(docs_df).collect()
        == []
    )


def test_packed_pieces_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(*read_table_rows(small_dir, "documents", "doc_id", "text"))
    ids_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in zip(
            doc_ids, get_reference_token_ids(WORD_LEVEL, texts)
        )
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    packed_counts = defaultdict(int)
    assert_contiguous(pieces, 4096)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
