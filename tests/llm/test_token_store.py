import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earlywarn.llm import token_store
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_prose


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_to_bytes(tokenizer, texts, end_id):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 4),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
)
def test_plane_compression_round_trip(values, id_bytes, plane_bits, ids_per_block):
    ids = np.array([value % 256**id_bytes for value in values], np.uint32)
    plane_format = token_store.PlaneFormat(id_bytes, plane_bits, ids_per_block)
    blocks = plane_format.compress(ids)
    assert all(len(frames) == 8 * id_bytes // plane_bits for frames in blocks)
    assert plane_format.decompress(blocks, len(ids)).tolist() == ids.tolist()


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(token_store, "CACHED_WORDS", 20)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = token_store.TextEncoder(Tokenizer.from_str(tokenizer.to_str()))
    edge_cases = st.sampled_from(
        [*" \n\t\x0b\x1c\x85\xa0\u0301'sΣİ1.,!aJßÉЯ\u030c~", "<|endoftext|>"]
    )
    fragments = edge_cases | st.text(max_size=3)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_encodings_match(texts):
        ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    ("name", "plane_bits", "end_id"),
    [("word_bpe_49k.json", 8, 2), ("byte_bpe_50k.json", 1, 2**16)],
)
def test_token_store_round_trips_all_documents_in_order(
    spark, tmp_path, name, plane_bits, end_id
):
    rows = [
        (doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(120)
    ] + EDGE_CASE_DOCS
    path = str(tmp_path / "store")
    size_options = {"block_ids": 100, "chunk_bytes": 3_000, "shard_bytes": 80_000}
    token_store.write_token_store(
        documents(spark, rows),
        path,
        get_tokenizer_path(name),
        end_id,
        plane_bits,
        **size_options,
    )

    result = token_store.read_token_store(spark, path).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    expected = encode_to_bytes(
        Tokenizer.from_file(get_tokenizer_path(name)), texts, end_id
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in result) == Counter(
        zip(doc_ids, expected)
    )
    assert [row.doc_id for row in result] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in result] == list(
        accumulate((row.n_tokens for row in result[:-1]), initial=0)
    )

    range_result = (
        token_store.read_token_store(spark, path, doc_range=(40, 90))
        .orderBy("start")
        .collect()
    )
    assert range_result == [row for row in result if row.doc_id in range(40, 91)]
    assert (
        token_store.read_token_store(spark, path, doc_range=(-99, -98)).collect() == []
    )


@pytest.mark.parametrize("repeated", [(5, generate_prose(5, 10)), (None, None)])
def test_heavily_duplicated_row_is_spread_across_shards(spark, tmp_path, repeated):
    rows = [(doc_id, generate_prose(doc_id, 10)) for doc_id in range(10)] + [
        repeated
    ] * 2_000
    path = str(tmp_path / "store")
    token_store.write_token_store(
        documents(spark, rows), path, get_tokenizer_path(), 2, shard_bytes=40_000
    )

    docs_per_shard = Counter()
    for chunk in spark.read.parquet(f"{path}/chunks").collect():
        docs_per_shard[chunk.shard] += len(chunk.doc_ids)
    assert max(docs_per_shard.values()) < len(rows) / 2

    doc_ids, texts = zip(*sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)))
    packed_ids = encode_to_bytes(Tokenizer.from_file(get_tokenizer_path()), texts, 2)
    start_offsets = accumulate((len(ids) // 4 for ids in packed_ids), initial=0)
    result = token_store.read_token_store(spark, path).orderBy("start").collect()
    assert [(row.doc_id, row.start, bytes(row.ids)) for row in result] == list(
        zip(doc_ids, start_offsets, packed_ids)
    )


def test_stored_token_checksums_match_reference_tokenizer(spark, data_dir, given_docs):
    doc_ids, texts = zip(*sorted(given_docs))
    packed_ids = encode_to_bytes(Tokenizer.from_file(get_tokenizer_path()), texts, 2)
    lengths = [len(ids) // 4 for ids in packed_ids]
    expected = list(
        zip(
            doc_ids,
            accumulate(lengths, initial=0),
            lengths,
            map(zlib.crc32, packed_ids),
        )
    )
    assert (
        sorted(token_store.stored_token_checksums(spark, data_dir).collect())
        == expected
    )
