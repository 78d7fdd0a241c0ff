"""Pack tokenised documents into fixed-length training sequences using bounded-space online best-fit bin packing.

Simple concatenation splits most documents that reach a sequence boundary. Here a document is split only if it exceeds
the sequence length, and each piece goes into the open sequence with the least free space that fits it. A bitset keyed
by free space finds that sequence with one shift. The number of open sequences is bounded: at the limit, the fullest is
closed first (Csirik and Johnson 2001).

Each task encodes and packs its partition as a stream, buffering only the token ids of its open sequences.
There is no shuffle, so there are no hot keys, and a failed task can simply be retried.
"""

import json
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    substring,
)
from tokenizers import Tokenizer, pre_tokenizers

from earlywarn.llm.words import text_slices
from earlywarn.storage import ddl_to_arrow_schema

SEQUENCE_SCHEMA = """n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"""

# Bytes of text encoded and sorted per batch, and tokens per output batch returned to Spark.
BATCH_BYTES = 4 * 2**20
OUTPUT_BATCH_TOKENS = 2**20

# Maximum number of words in each task's token id cache.
CACHED_WORDS = 2_000_000

# Texts per tokenizer call, and words concatenated per text, since one long text is cheaper than many short ones.
ENCODE_BATCH_SIZE = 128

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Piece(NamedTuple):
    """A chunk of a document's token ids, with its index (``number``) and token offset in the document (``start``)."""

    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1_024,
    open_sequences: int = 4_096,
    docs_per_task: int = 65_536,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), append ``end_id`` to each, and pack into ``capacity``-token sequences.

    ``tokenizer_path`` points to a ``tokenizers`` definition and only needs to exist on the driver. Each task keeps at
    most ``open_sequences`` open. Small input partitions are coalesced to about ``docs_per_task`` rows, which improves
    the word cache hit rate and packing efficiency. The output is deterministic for the same partitions.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` as little-endian 32-bit integers, and
    ``pieces``. Each piece has a ``doc_id``, an index (``piece``), a ``start`` offset in the document, a ``length`` and
    an ``offset`` in the sequence. A document longer than ``capacity`` is split into full sequences, with the remainder
    as its first piece.

    Null texts are treated as empty and yield only ``end_id``. Every row is packed, regardless of its id. Empty input
    returns no rows.
    """
    if min(capacity, open_sequences, docs_per_task) < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "sizes must be positive, and the end id an unsigned 32-bit integer"
        )
    sc = docs.sparkSession.sparkContext
    schema = ddl_to_arrow_schema(SEQUENCE_SCHEMA)
    # Safe to broadcast: vocabulary size is independent of the corpus. Each worker reuses one copy across its tasks.
    tokenizer = sc.broadcast(Tokenizer.from_file(tokenizer_path))

    def generate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ByteLevelEncoder(tokenizer.value)
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], BATCH_BYTES)
        ):
            ids, end_offsets = encoder.encode(batch["text"])
            doc_tokens = np.split(
                np.insert(ids, end_offsets, end_id),
                (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1],
            )
            pieces = [
                piece
                for doc in zip(batch["doc_id"].to_pylist(), doc_tokens)
                for piece in cut(*doc, capacity)
            ]
            # Sort longest first so that short pieces fill the gaps left by long ones.
            yield from sorted(pieces, key=lambda piece: -len(piece.ids))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences in batched(
            pack_best_fit(generate_pieces(batches), capacity, open_sequences),
            OUTPUT_BATCH_TOKENS // capacity + 1,
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(pieces) for pieces in sequences], schema
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    task_waves = math.ceil(
        max(texts.count(), 1) / docs_per_task / sc.defaultParallelism
    )
    sequences = texts.coalesce(task_waves * sc.defaultParallelism).mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def describe_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with a checksum of its packed tokens (``ids_crc32``)."""
    ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 byte-level BPE tokens and return the location of each piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return describe_pieces(
        pack_documents(docs, tokenizer_path, end_id=2, capacity=1_024)
    )


def cut(doc_id: int | None, ids: np.ndarray, capacity: int) -> Iterator[Piece]:
    """Split a document into pieces. Only the first can be partial. Slices are copied so the batch can be freed."""
    end_offsets = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for piece_index, (start, end) in enumerate(pairwise([0, *end_offsets])):
        yield Piece(doc_id, piece_index, start, ids[start:end].astype("<u4"))


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack pieces in input order and yield each sequence as it closes. Full sequences close immediately."""
    # Bit f of ``space_bitset`` is set if ``open_by_space[f]`` contains an open sequence with exactly f free slots.
    space_bitset, open_by_space, open_count = 0, defaultdict(list), 0

    def pop_best_fit(min_space: int) -> tuple[int, list[Piece]]:
        nonlocal space_bitset, open_count
        candidate_bits = space_bitset >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        sequence, open_count = open_by_space[free_space].pop(), open_count - 1
        if not open_by_space[free_space]:
            space_bitset ^= 1 << free_space
        return free_space, sequence

    for piece in pieces:
        size = len(piece.ids)
        free_space, sequence = (
            pop_best_fit(size) if space_bitset >> size else (capacity, [])
        )
        sequence.append(piece)
        if free_space == size:
            yield sequence
            continue
        if open_count == max_open:
            yield pop_best_fit(0)[1]
        open_by_space[free_space - size].append(sequence)
        space_bitset, open_count = space_bitset | 1 << free_space - size, open_count + 1
    while space_bitset:
        yield pop_best_fit(0)[1]


class ByteLevelEncoder:
    """Encode texts without added special tokens, truncation or padding, caching the token ids of each distinct word.

    The byte-level pre-tokenizer always splits at a space followed by non-whitespace, so the *words* starting at those
    boundaries can be encoded independently. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer.to_str()))
        self._words, self._word_ids = pa.array([], pa.large_binary()), self._tokenize(
            []
        )

        # Vocabulary tokens use one character per byte. Added tokens are stored as literal text and split the input.
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Null texts produce no tokens."""
        if not self._by_word:
            encoded = self._tokenize(texts.fill_null("").to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]

        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b"".join([*text_bytes, b"\n\n"]), np.uint8)
        text_ends = np.cumsum(list(map(len, text_bytes)))
        is_boundary = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[[0, *text_ends]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )

        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        encoded = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[boundaries.searchsorted(text_ends)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > CACHED_WORDS:
            # Keep the oldest entries on eviction, since frequent words tend to appear early.
            self._words, self._word_ids = (
                self._words[: CACHED_WORDS // 2],
                self._word_ids[: CACHED_WORDS // 2],
            )
        # Build the hash table on the batch's words, the much smaller side, and probe it with the cached words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        miss_indices = np.flatnonzero(cache_indices < 0)
        new_words = words.take(miss_indices).to_numpy(zero_copy_only=False)
        # A text's first word may not start with a word boundary, so it would merge with the previous word if joined.
        lead_bytes = np.array(new_words, "S2").view(np.uint8).reshape(-1, 2)
        can_join = (lead_bytes[:, 0] == ord(" ")) & self._opens_word[lead_bytes[:, 1]]
        miss_indices = np.concatenate([miss_indices[can_join], miss_indices[~can_join]])
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        standalone_ids = self._tokenize(
            [word.decode() for word in new_words[~can_join]]
        )
        self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._tokenize_joined(new_words[can_join]), standalone_ids]
        )
        return cache_indices

    def _tokenize(self, texts: Sequence[str]) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch in batched(texts, ENCODE_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    def _tokenize_joined(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode concatenated words, then split the token ids back into one list per word using byte offsets."""
        ids = self._tokenize(
            [b"".join(batch).decode() for batch in batched(words, ENCODE_BATCH_SIZE)]
        ).values
        word_ends = np.cumsum([0, *map(len, words)])
        offsets = (
            self._token_bytes[ids.to_numpy()].cumsum().searchsorted(word_ends, "right")
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer splits only on the standard byte-level pattern and its vocabulary covers every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["single_word"] for token in config["added_tokens"]
        )
    )


def _build_sequence_row(pieces: Sequence[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for doc_id, piece_index, start, ids in pieces:
        piece_metadata.append((doc_id, piece_index, start, len(ids), offset))
        offset += len(ids)
    return {
        "n_tokens": offset,
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }
