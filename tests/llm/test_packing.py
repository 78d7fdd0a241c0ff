import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earlywarn.llm import packing
from earlywarn.llm.packing import (
    ByteLevelEncoder,
    Piece,
    pack_best_fit,
    describe_pieces,
    pack_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, documents

FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0  　.'<1aéя漢",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<|endoftext|>",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return ByteLevelEncoder(Tokenizer.from_file(path)), Tokenizer.from_file(path)


def assert_packed(actual, rows, tokenizer, capacity):
    """Assert that each piece appears once with the right token IDs and that no sequence has gaps or exceeds capacity.

    Return the token count of each sequence.
    """
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        start = 0
        for idx, piece_tokens in enumerate(
            np.split(ids, range(len(ids) % capacity or capacity, len(ids), capacity))
        ):
            expected[
                doc_id, idx, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
            start += len(piece_tokens)
    assert Counter(row[:5] for row in actual) == expected

    token_counts = defaultdict(int)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id] <= capacity - row.length
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, end_offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, end_offsets[:-1])
    ] == expected


def test_word_cache_eviction_preserves_token_ids(tokenizer, given_docs, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    encoder = ByteLevelEncoder(tokenizer)
    for _, text in given_docs[:20]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=200), st.integers(1, 6))
def test_bitset_packing_matches_brute_force(sizes, max_open_bins):
    pieces = [Piece(doc_id, 0, 0, np.zeros(size)) for doc_id, size in enumerate(sizes)]
    packed = list(pack_best_fit(pieces, 70, max_open_bins))
    token_counts = [sum(len(piece.ids) for piece in sequence) for sequence in packed]
    assert token_counts == brute_force.bounded_best_fit(sizes, 70, max_open_bins)
    assert sorted(piece.doc_id for sequence in packed for piece in sequence) == list(
        range(len(sizes))
    )


def test_assigns_piece_to_best_fit_and_closes_fullest_sequence():
    pieces = [Piece(0, 0, 0, np.zeros(size)) for size in (6, 7, 2, 8, 4)]
    assert [
        [len(piece.ids) for piece in sequence]
        for sequence in pack_best_fit(pieces, 10, 2)
    ] == [[7, 2], [6, 4], [8]]


def test_edge_case_rows_are_packed_fully_and_deterministically(
    spark, tokenizer, tokenizer_file
):
    # Including the EOS token, these lengths are one token under, exactly at and one token over 1x and 2x capacity.
    rows = [
        *((size, " the" * size) for size in (62, 63, 64, 126, 127, 128)),
        *EDGE_CASE_DOCS,
    ]
    sequences_df = pack_documents(
        documents(spark, rows), tokenizer_file, end_id=2, capacity=64, open_sequences=2
    )
    actual = describe_pieces(sequences_df).collect()
    assert_packed(actual, rows, tokenizer, 64)
    assert describe_pieces(sequences_df).collect() == actual
    assert all(len(row.ids) == 4 * row.n_tokens for row in sequences_df.collect())


def test_text_larger_than_batch_is_fully_packed(spark, tokenizer_file):
    num_words = packing.BATCH_BYTES // 4 + 5
    sequences_df = pack_documents(
        documents(spark, [(1, " the" * num_words), (2, "a")]), tokenizer_file, end_id=2
    )
    assert dict(
        describe_pieces(sequences_df).groupBy("doc_id").sum("length").collect()
    ) == {1: num_words + 1, 2: 2}


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert (
        pack_documents(documents(spark, []), tokenizer_file, end_id=2).collect() == []
    )


def test_packs_input_documents_near_optimally_without_shuffle(
    spark, data_dir, given_docs, tokenizer, capsys
):
    pieces_df = packing.packed_pieces(spark, data_dir)
    token_counts = assert_packed(pieces_df.collect(), given_docs, tokenizer, 1_024)
    assert len(token_counts) <= 1.005 * math.ceil(sum(token_counts) / 1_024)
    pieces_df.explain()
    assert "Exchange" not in capsys.readouterr().out
