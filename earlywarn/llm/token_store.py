"""A compressed token id store that transposes blocks of ids into bit or byte planes.

The high bytes of ids vary far less than the low bytes, so planes compress better separately than interleaved. A store
is a directory with three parts. All are written through Spark, so they work on any file system and survive executor
loss.

``chunks``       One Parquet row per batch of whole documents: their ``doc_ids``, ``lengths`` and ``blocks``. A block
                 holds ``block_ids`` ids (possibly fewer at the end of a chunk) as one Zstandard frame per plane, least
                 significant first.
``index``        Each chunk's document id range, global token offset (``start``) and sizes.
``format.json``  The ``PlaneFormat``. Written last as a commit marker, so a store without it is incomplete.
"""

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer, pre_tokenizers

from earlywarn import storage
from earlywarn.llm.copies import ROW_BYTES, with_duplicate_index
from earlywarn.llm.words import WHITE_SPACE, split_words, text_slices
from earlywarn.scaling import join_lookup, compute_salt
from earlywarn.storage import ddl_to_arrow_schema, new_scratch_path

CHUNK_SCHEMA = (
    "shard int, offset bigint, n_ids bigint, n_bytes bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, blocks array<array<binary>>"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Planes are already compressed. Small row groups limit reader and writer buffer sizes.
CHUNK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Maximum number of words in a task's token id cache.
CACHED_WORDS = 1_500_000

# Texts or words per tokenizer call. Encoding objects use far more memory than the ids they contain.
ENCODE_BATCH_SIZE = 256

# Single-token delimiter between plain words that are concatenated into one tokenizer input.
SEPARATOR = "~"

# Detects whitespace-sensitive tokenizers, which encode this text differently as a whole than word by word.
WHITE_SPACE_PROBE = (
    " One of the  words,\tit's in a\nnew York line.\r\n\n12 34\x0bend\x0c "
)

# Most words are "plain": Latin or Cyrillic letters and an optional period or comma. The probes cover all those letters.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+[.,]?$"
PLAIN_WORD_PROBES = [
    f"{char}{char}e{punct}"
    for char in map(chr, range(0x450))
    for punct in ("", ".", ",")
    if re.match(PLAIN_WORD_PATTERN, char)
]


@dataclass(frozen=True)
class PlaneFormat:
    """Codec for ``id_bytes``-byte ids in blocks of ``block_ids``, split into planes of ``plane_bits`` bits (1 or 8)."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and a block at least one id")

    def compress(self, ids: np.ndarray) -> list[list[bytes]]:
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        blocks = []
        id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : self.id_bytes]
        for start in range(0, len(ids), self.block_ids):
            planes = np.ascontiguousarray(id_bytes[start : start + self.block_ids].T)
            if self.plane_bits == 1:
                planes = [
                    np.packbits(plane >> bit & 1)
                    for plane in planes
                    for bit in range(8)
                ]
            blocks.append([compressor.compress(plane) for plane in planes])
        return blocks

    def decompress(self, blocks: list[list[bytes]], count: int) -> np.ndarray:
        decompressor = zstandard.ZstdDecompressor()
        ids = np.zeros(count, "<u4")
        for start, frames in zip(range(0, count, self.block_ids), blocks, strict=True):
            block = ids[start : start + self.block_ids]
            for plane_index, frame in enumerate(frames):
                plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
                if self.plane_bits == 1:
                    plane = np.unpackbits(plane, count=len(block))
                block |= plane.astype("<u4") << plane_index * self.plane_bits
        return ids


class TextEncoder:
    """Encodes texts without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts can be encoded word by word. Each distinct word is then tokenized once
    and cached, which is several times faster. If preprocessing only lowercases plain words and splits off punctuation,
    those words also bypass the normalizer and pre-tokenizer regex. Probe inputs determine whether each fast path is
    safe; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lean = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._lean.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._words, self._word_ids = pa.array([], pa.large_binary()), self._tokenize(
            []
        )

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([WHITE_SPACE_PROBE, *added_tokens])
        self._by_word = self._tokenize([probe]).values.equals(
            self._tokenize(probe.split()).values
        )
        plain_words = PLAIN_WORD_PROBES + [
            token for token in added_tokens if re.match(PLAIN_WORD_PATTERN, token)
        ]
        self._has_lean_path = self._by_word and self._tokenize(plain_words).equals(
            self._tokenize_plain(plain_words)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Null texts produce no tokens."""
        if not self._by_word:
            encoded = self._tokenize(texts.fill_null("").to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]

        if len(self._words) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._word_ids = (
                self._words[: CACHED_WORDS // 2],
                self._word_ids[: CACHED_WORDS // 2],
            )
        words = split_words(texts, WHITE_SPACE, fold_case=False)
        dict_encoded = words.values.dictionary_encode()
        # Look up cached words in the batch's dictionary, which needs a much smaller hash table than the reverse.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        new_words = dict_encoded.dictionary.take(cache_misses).cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(new_words, PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._has_lean_path
        )
        plain_words, other_words = (
            new_words.filter(mask).to_numpy(zero_copy_only=False)
            for mask in (is_plain, ~is_plain)
        )
        cache_misses = np.concatenate([cache_misses[is_plain], cache_misses[~is_plain]])
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays(
            [self._words, dict_encoded.dictionary.take(cache_misses)]
        )
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._tokenize_plain(plain_words),
                self._tokenize(other_words),
            ]
        )

        encoded = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.first[1:]]

    def _tokenize(self, texts: Sequence[str]) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = list(texts[start : start + ENCODE_BATCH_SIZE])
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], parts[0].type)
            )
        return pa.concat_arrays(parts)

    def _tokenize_plain(self, words: Sequence[str]) -> pa.ListArray:
        """Tokenize plain words, concatenating each batch into one text to amortize the per-text overhead."""
        token_ids = []
        for start in range(0, len(words), ENCODE_BATCH_SIZE):
            text = f" {SEPARATOR} ".join(
                [*words[start : start + ENCODE_BATCH_SIZE], ""]
            )
            text = text.lower().replace(".", " .").replace(",", " ,")
            token_ids += self._lean.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(token_ids, np.uint32)
        is_separator = np.isin(ids, self._lean.encode(SEPARATOR).ids)
        ends = np.flatnonzero(is_separator) - np.arange(is_separator.sum())
        return pa.ListArray.from_arrays(
            np.concatenate([[0], ends]).astype(np.int32), ids[~is_separator]
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = 65_536,
    chunk_bytes: int = 4 * 2**20,
    shard_bytes: int = 96 * 2**20,
    order_by: str = "doc_id",
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id`` to each, and write the ids sorted by ``order_by``.

    ``path`` must be new. ``tokenizer_file`` is a ``tokenizers`` library definition and only needs to exist on the
    driver. A chunk holds about ``chunk_bytes`` of text, and a file at most about ``shard_bytes``.

    Null text is treated as empty and produces only ``end_id``. Very long texts are stored unsplit in an oversized
    chunk. Every row is written, in ascending order with nulls last and ties broken by ``doc_id``, then text hash. Empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    max_id = max(end_id, *tokenizer.get_vocab().values())
    if end_id < 0 or max_id >= 2**32:
        raise ValueError("ids must be unsigned 32-bit integers")
    plane_format = PlaneFormat(
        math.ceil(max_id.bit_length() / 8), plane_bits, block_ids
    )
    # The vocabulary does not grow with the input, so it is safe to broadcast. Each worker reuses one copy across
    # tasks, since a tokenizer's cache is never freed.
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    schema = ddl_to_arrow_schema(CHUNK_SCHEMA)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(broadcast_tokenizer.value)
        offset = 0
        for batch in (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], chunk_bytes)
        ):
            ids, ends = encoder.encode(batch["text"])
            ids = np.insert(ids, ends, end_id)
            blocks = plane_format.compress(ids)
            size = sum(len(frame) for frames in blocks for frame in frames)
            lengths = np.diff(ends, prepend=0) + 1
            row = [
                batch["shard"][0].as_py(),
                offset,
                len(ids),
                size,
                batch["doc_id"].to_pylist(),
                lengths,
                blocks,
            ]
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(ids)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), "text", *{order_by} - {"doc_id"}
    )
    text_bytes, max_duplicate_bytes = (
        texts.groupBy("doc_id", xxhash64("text"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(zeroifnull(octet_length("text")) + ROW_BYTES).alias("bytes"),
        )
        .agg(
            coalesce(F.sum("bytes"), lit(1)),
            zeroifnull(F.max(when(col("rows") > 1, col("bytes")))),
        )
        .first()
    )
    # Larger shards get more word cache hits. Use a multiple of the core count, unless shards would drop below 1 MiB.
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(text_bytes / shard_bytes / cores)
    shard_count = min(
        task_waves * cores, math.ceil(text_bytes / min(shard_bytes, 2**20))
    )
    sort_keys = [
        *map(asc_nulls_last, dict.fromkeys([order_by, "doc_id"])),
        xxhash64("text"),
    ]
    if max_duplicate_bytes > shard_bytes:
        # Range partitioning cannot split identical rows, so add a tiebreaker to avoid an oversized shard.
        texts = with_duplicate_index(texts, shard_count)
        sort_keys = [*sort_keys, col("copy")]
    # Each task holds a tokenizer and word cache in memory, so limit Arrow batches to one chunk of text.
    encoded = (
        _with_isolated_session(
            texts, {"spark.sql.execution.arrow.maxBytesPerBatch": str(chunk_bytes)}
        )
        .repartitionByRange(shard_count, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({"shard": spark_partition_id(), "text": make_valid_utf8("text")})
        .mapInArrow(encode_shard, CHUNK_SCHEMA)
    )
    encoded.write.options(**CHUNK_OPTIONS).parquet(f"{path}/chunks")

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    shard_starts = (
        chunks.groupBy("shard")
        .agg(F.sum("n_ids").alias("total"))
        .select(
            "shard",
            (F.sum("total").over(Window.orderBy("shard")) - col("total")).alias(
                "shard_start"
            ),
        )
    )
    index = chunks.join(shard_starts, "shard").select(
        "shard",
        "offset",
        (col("shard_start") + col("offset")).alias("start"),
        "n_ids",
        "n_bytes",
        array_min("doc_ids").alias("first_doc_id"),
        array_max("doc_ids").alias("last_doc_id"),
    )
    index.write.parquet(f"{path}/index")
    storage.write_json(spark, f"{path}/format.json", asdict(plane_format))


def read_token_store(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers.

    If ``doc_range`` (an inclusive ``doc_id`` range) is given, the index is used to prune chunks before decompression.
    """
    plane_format = PlaneFormat(**storage.read_json(spark, f"{path}/format.json"))
    schema = ddl_to_arrow_schema(DOCUMENT_SCHEMA)

    def decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            ids, lengths = plane_format.decompress(
                chunk["blocks"], chunk["n_ids"]
            ), np.array(chunk["lengths"])
            starts = np.cumsum(lengths) - lengths
            packed_ids = [part.tobytes() for part in np.split(ids, starts[1:])]
            starts += chunk["shard_start"] + chunk["offset"]
            yield pa.record_batch(
                [chunk["doc_ids"], starts, lengths, packed_ids], schema=schema
            )

    index = spark.read.parquet(f"{path}/index")
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    if doc_range:
        index = index.where(
            (col("last_doc_id") >= doc_range[0]) & (col("first_doc_id") <= doc_range[1])
        )
        chunks = chunks.where(
            col("shard").between(*index.agg(F.min("shard"), F.max("shard")).first())
        )
    shards = index.groupBy("shard").agg(
        F.min(col("start") - col("offset")).alias("shard_start"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    documents = (
        join_lookup(chunks, shards, "shard", compute_salt("offset"))
        .where(col("offset").between(col("first_offset"), col("last_offset")))
        .mapInArrow(decode_chunks, DOCUMENT_SCHEMA)
    )
    return (
        documents.where(col("doc_id").between(*doc_range)) if doc_range else documents
    )


def store_and_check(
    docs: DataFrame,
    path: str,
    tokenizer_dir: str | None = None,
    order_by: str = "doc_id",
) -> DataFrame:
    """Write a token store using the word-level vocabulary and end id 2, then read back and checksum each document.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    write_token_store(docs, path, tokenizer_file, end_id=2, order_by=order_by)
    stored_docs = read_token_store(docs.sparkSession, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's offset, token count and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return store_and_check(docs, new_scratch_path(spark, "token-store"))


def _with_isolated_session(rows: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Rebind ``rows`` to a cloned session so that the ``settings`` overrides do not affect other jobs."""
    spark = rows.sparkSession
    view_name = f"earlywarn_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
