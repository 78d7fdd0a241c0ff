"""Exact BM25 top-k search, pruned with score upper bounds from bit-sliced Bloom signatures.

A document's *signature* is a Bloom filter of its terms. A term is inserted once for each threshold in ``TIERS`` that
its frequency reaches, so the filter bounds term frequency as well as testing membership. Signatures are stored
transposed (Goodwin et al. 2017): a *slice* is one machine word holding the same bit of 64 signatures, so a few ANDs
identify which of those documents may contain a term. Each such group, or *strip*, contains documents of similar length
and has a filter width sized to match.

Bloom filters have no false negatives, so the weighted sum of those bitmaps is an upper bound on a document's score.
Each task computes exact scores in descending order of bound, until the remaining bounds are below its k-th best score.

The index is built without a shuffle, and a search shuffles only each task's top-k hits. The index directory contains:

``blocks``       One Parquet row per few megabytes of text: the signatures, and each document's terms and frequencies.
``corpus.json``  The document count, total term count and number of Bloom filter probes. Written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    log,
    monotonically_increasing_id,
    row_number,
    zeroifnull,
)

from earlywarn import storage
from earlywarn.llm.words import NOT_ALPHANUMERIC, split_words, text_slices
from earlywarn.scaling import compute_salt
from earlywarn.storage import (
    ddl_to_arrow_schema,
    checkpoint,
    new_scratch_path,
    create_small_dataframe,
)

# ``terms`` is the block's vocabulary, and ``holders`` is each term's document frequency within the block. ``lengths``
# and ``sizes`` are each document's total and distinct term counts. ``members`` holds the ids of those distinct terms,
# and ``counts`` their term frequencies. ``widths`` is the number of slices in each strip.
BLOCK_SCHEMA = """doc_ids array<bigint>, lengths array<bigint>, sizes array<bigint>, terms array<binary>,
    holders array<int>, members binary, counts binary, widths array<bigint>, slices binary"""
HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"

# Use small row groups to limit writer and reader buffer sizes.
BLOCK_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Minimum term frequency of each tier. BM25 saturates, so higher frequencies need fewer tiers.
TIERS = (1, 2, 3, 5, 9)

DOCS_PER_STRIP = 64

# Number of query terms whose bitmaps are unpacked at once.
TERM_BATCH_SIZE = 256

# A term contributes at most this multiple of its weight to a score, regardless of its frequency.
TERM_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters (k1 in tenths, b in percent). Integer arithmetic makes scores independent of summation order.

    Given N non-empty documents, a term with document frequency df has IDF ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def damping(self, lengths: np.ndarray, corpus: CorpusStats) -> np.ndarray:
        """Return length-normalized k1 in thousandths: the term frequency that yields half the maximum term score."""
        relative = [
            self.b_percent * length * corpus.documents // max(corpus.terms, 1)
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(relative, np.int64))


class CorpusStats(NamedTuple):
    """Counts of non-empty ``documents``, total ``terms`` including repeats, and Bloom filter ``probes`` per key."""

    documents: int
    terms: int
    probes: int


class TermCounts(NamedTuple):
    """Sparse term frequencies: one entry per (text, term), sorted by text (``owners``) and term id (``members``)."""

    terms: pa.Array
    owners: np.ndarray
    members: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        words = split_words(texts, NOT_ALPHANUMERIC, fold_case=True)
        encoded = words.values.dictionary_encode()
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.first))
        entries, counts = np.unique(
            text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return cls(
            encoded.dictionary.cast(pa.binary()),
            entries >> 32,
            entries & 0xFFFFFFFF,
            counts,
        )

    def keys(self) -> np.ndarray:
        """Return the 64-bit hash of each entry's term."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.terms.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.terms))[self.members]


class Query(NamedTuple):
    """A query's distinct terms: their vocabulary ids, hashes and weights (IDF times query term frequency)."""

    number: int
    members: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    def in_parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(self.members), TERM_BATCH_SIZE):
            yield tuple(column[start : start + TERM_BATCH_SIZE] for column in self[1:])


def build_index(
    docs: DataFrame,
    path: str,
    bits_per_key: int = 12,
    probes: int = 3,
    block_bytes: int = 4 * 2**20,
) -> None:
    """Build a search index of ``docs`` (``doc_id``, ``text``) in the new directory ``path``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Filter and block sizes affect
    how many documents a search can prune, but never its results.

    Null or empty texts have no terms and never match. Very long texts are indexed in full, in a larger block. Each row
    is a separate document, even if its id is null or duplicated. Empty input produces an empty index.
    """
    if min(bits_per_key, probes, block_bytes) < 1:
        raise ValueError("bits_per_key, probes and block_bytes must be positive")
    spark = docs.sparkSession
    schema = ddl_to_arrow_schema(BLOCK_SCHEMA)

    def index_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], block_bytes)
        ):
            sorted_batch = batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            yield _index_block(schema, sorted_batch, bits_per_key, probes)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("binary").alias("text"),
    )
    texts.mapInArrow(index_texts, BLOCK_SCHEMA).write.options(**BLOCK_OPTIONS).parquet(
        f"{path}/blocks"
    )
    lengths = (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .select(explode("lengths").alias("length"))
    )
    totals = lengths.agg(
        count_if(col("length") > 0), zeroifnull(F.sum("length"))
    ).first()
    storage.write_json(
        spark, f"{path}/corpus.json", CorpusStats(*totals, probes)._asdict()
    )


def search(
    queries: DataFrame,
    index_path: str,
    top: int = 20,
    rule: Bm25 = Bm25(),
    pass_bytes: int = 2**20,
) -> DataFrame:
    """Return the exact ``top`` documents in the index for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``, for positive scores only. Ties are broken by
    ascending ``doc_id``, nulls last. Repeated query terms count once per occurrence. Each row is a separate query, even
    if its id is null or duplicated. Null or empty queries match nothing. Empty input or an empty index returns no rows.

    Queries are broadcast in batches of at most ``pass_bytes`` plus one query, and each batch scans the index once.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    spark = queries.sparkSession
    corpus = CorpusStats(**storage.read_json(spark, f"{index_path}/corpus.json"))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{index_path}/blocks")
    keyed_queries = checkpoint(
        queries.select(
            monotonically_increasing_id().alias("query"),
            "item_id",
            col("text").cast("binary"),
        )
    )

    hits_dir = new_scratch_path(spark, "hits")
    paths = []
    for rows in _batch_queries(
        keyed_queries.select("query", "text").toLocalIterator(), pass_bytes
    ):
        query_broadcast = spark.sparkContext.broadcast(
            _build_weighted_queries(rows, blocks, corpus)
        )
        paths.append(f"{hits_dir}/{len(paths)}")
        scan = partial(
            _top_k_per_partition,
            ddl_to_arrow_schema(HIT_SCHEMA),
            query_broadcast,
            corpus,
            rule,
            top,
        )
        blocks.drop("holders").mapInArrow(scan, HIT_SCHEMA).write.parquet(paths[-1])
        query_broadcast.unpersist()

    def top_k(hits: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), col("doc_id").asc_nulls_last()
        )
        return hits.withColumn("rank", row_number().over(window)).where(
            col("rank") <= top
        )

    # Each query has hits from every task, so merge them in two stages: per salt bucket, then per query.
    top_hits = top_k(
        top_k(
            spark.read.schema(HIT_SCHEMA).parquet(*paths),
            "query",
            compute_salt("doc_id"),
        ),
        "query",
    )
    return top_hits.join(keyed_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    path = new_scratch_path(spark, "search-index")
    build_index(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return search(spark.read.parquet(f"{data_dir}/benchmark.parquet"), path, top=20)


class IndexBlock:
    """A deserialized index row that computes upper bounds and exact scores for its documents."""

    def __init__(
        self,
        row: pa.RecordBatch,
        query_terms: pa.Array,
        corpus: CorpusStats,
        rule: Bm25,
    ) -> None:
        def read_list(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        def read_binary(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(row[name][0].as_py(), dtype)

        self.doc_ids = row["doc_ids"][0].as_py()
        self._probes = corpus.probes
        self._slices = read_binary("slices", "<u8")
        self._widths = read_list("widths")
        self._damping = rule.damping(read_list("lengths"), corpus)
        max_tier_scores = [
            _term_score(min_count - 1, self._damping) for min_count in TIERS[1:]
        ]
        self._tier_credit = np.diff(
            max_tier_scores, axis=0, prepend=0, append=TERM_SCORE_SCALE
        )

        # Terms missing from the block map to the first unused id. The entries end with a sentinel that never matches.
        terms = row["terms"][0].values
        self._numbers = pc.index_in(query_terms, terms).fill_null(len(terms)).to_numpy()
        doc_indices = np.repeat(np.arange(len(self.doc_ids)), read_list("sizes"))
        self._entries = np.append(
            doc_indices << 32 | read_binary("members", "<u4"), np.iinfo(np.int64).max
        )
        self._counts = np.append(read_binary("counts", "<u4").astype(np.int64), 0)

    def upper_bounds(self, query: Query) -> np.ndarray:
        """Return an upper bound on each document's score."""
        tiers = np.arange(len(TIERS))[:, None, None]
        strip_offsets = np.cumsum(self._widths) - self._widths
        tier_weights = np.zeros_like(self._tier_credit)
        for _, keys, weights in query.in_parts():
            bit_positions = _bloom_bit_positions(
                keys[:, None], tiers, self._widths, self._probes
            )
            bitmaps = np.bitwise_and.reduce(
                [self._slices[strip_offsets + position] for position in bit_positions]
            )
            # A term in one tier is also in all lower tiers, so a cumulative AND removes most false positives.
            bitmaps = np.bitwise_and.accumulate(bitmaps).view(np.uint8)
            might_contain = np.unpackbits(
                bitmaps, axis=2, count=len(self.doc_ids), bitorder="little"
            )
            tier_weights += np.einsum("t,ktd->kd", weights, might_contain)
        return (tier_weights * self._tier_credit).sum(axis=0)

    def scores(self, query: Query, doc_indices: np.ndarray) -> np.ndarray:
        """Return the exact scores of the documents at ``doc_indices``."""
        total = np.zeros(len(doc_indices), np.int64)
        for term_ids, _, weights in query.in_parts():
            lookup_keys = doc_indices[:, None] << 32 | self._numbers[term_ids]
            positions = self._entries.searchsorted(lookup_keys)
            counts = self._counts[positions] * (self._entries[positions] == lookup_keys)
            total += _term_score(counts, self._damping[doc_indices, None]) @ weights
        return total


class TopKCollector:
    """Tracks the current ``top`` documents for one query and the minimum competitive score."""

    def __init__(self, query: Query, top: int) -> None:
        self.query, self._top, self._least = query, top, 1
        self.hits: list[tuple[int | None, int]] = []

    def offer(self, block: IndexBlock) -> None:
        """Score documents whose upper bound meets the threshold. Equal bounds are kept, as a tie may win on id."""
        bounds = block.upper_bounds(self.query)
        step = self._top
        candidates = np.flatnonzero(bounds >= self._least)
        candidates = candidates[np.argsort(-bounds[candidates])]
        while len(candidates):
            scored = zip(
                candidates[:step].tolist(),
                block.scores(self.query, candidates[:step]).tolist(),
            )
            self.hits += [
                (block.doc_ids[doc_index], score)
                for doc_index, score in scored
                if score >= self._least
            ]
            self.hits = sorted(
                self.hits, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0)
            )[: self._top]
            if len(self.hits) == self._top:
                self._least = self.hits[-1][1]
            candidates = candidates[step:][bounds[candidates[step:]] >= self._least]
            step = 2 * step


def _term_score(counts: np.ndarray | int, damping: np.ndarray) -> np.ndarray:
    """Return the score contribution of a term with weight 1 at the given term frequencies."""
    return 1_000 * TERM_SCORE_SCALE * counts // np.maximum(1_000 * counts + damping, 1)


def _bloom_bit_positions(
    keys: np.ndarray, tier: np.ndarray, widths: np.ndarray, probes: int
) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions for the given tier and filter widths. Each probe uses its own odd multiplier."""
    for probe in range(probes):
        multiplier = np.power(
            np.uint64(0x9E3779B97F4A7C15), (tier * probes + probe + 1).astype(np.uint64)
        )
        yield (keys * multiplier >> 32).view(np.int64) * widths >> 32


def _index_block(
    schema: pa.Schema, docs: pa.RecordBatch, bits_per_key: int, probes: int
) -> pa.RecordBatch:
    term_counts = TermCounts.of(docs["text"])
    keys, (strips, lanes) = term_counts.keys(), np.divmod(
        term_counts.owners, DOCS_PER_STRIP
    )
    strip_sizes = np.bincount(np.arange(len(docs)) // DOCS_PER_STRIP)
    keys_per_strip = np.bincount(
        strips, np.searchsorted(TIERS, term_counts.counts, "right"), len(strip_sizes)
    )
    widths = (bits_per_key * keys_per_strip // strip_sizes).astype(np.int64) + 1

    bits = np.zeros((widths.sum(), DOCS_PER_STRIP), bool)
    strip_offsets = np.cumsum(widths) - widths
    for tier, min_count in enumerate(TIERS):
        entries = np.flatnonzero(term_counts.counts >= min_count)
        first_slice = strip_offsets[strips[entries]]
        lane = lanes[entries]
        for position in _bloom_bit_positions(
            keys[entries], np.array([tier]), widths[strips[entries]], probes
        ):
            bits[first_slice + position, lane] = True

    list_cols = {
        "doc_ids": docs["doc_id"],
        "lengths": np.bincount(
            term_counts.owners, term_counts.counts, len(docs)
        ).astype(np.int64),
        "sizes": np.bincount(term_counts.owners, minlength=len(docs)),
        "terms": term_counts.terms,
        "holders": np.bincount(term_counts.members).astype(np.int32),
        "widths": widths,
    }
    binary_cols = {
        "members": term_counts.members.astype("<u4"),
        "counts": term_counts.counts.astype("<u4"),
        "slices": np.packbits(bits, bitorder="little"),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_cols.items()
    }
    return pa.record_batch(
        row | {name: [values.tobytes()] for name, values in binary_cols.items()},
        schema=schema,
    )


def _batch_queries(queries: Iterable[Row], block_bytes: int) -> Iterator[list[Row]]:
    batch, n_bytes = [], 0
    for query in queries:
        if query.text:
            batch.append(query)
            n_bytes += len(query.text)
        if batch and n_bytes >= block_bytes:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _build_weighted_queries(
    rows: Sequence[Row], blocks: DataFrame, corpus: CorpusStats
) -> tuple[pa.Array, list[tuple]]:
    """Return the vocabulary of a query batch and the fields of each ``Query``, with terms weighted by IDF."""
    term_counts = TermCounts.of(pa.array([row.text for row in rows], pa.binary()))
    vocab = create_small_dataframe(
        blocks.sparkSession,
        enumerate(term_counts.terms.to_pylist()),
        "member int, term binary",
    )
    idf = floor(1_000 * log((2 * corpus.documents + 2) / (2 * F.sum("holders") + 1)))
    doc_freqs = blocks.select(
        inline(arrays_zip("terms", "holders")).alias("term", "holders")
    )
    idfs = dict(
        doc_freqs.join(broadcast(vocab), "term").groupBy("member").agg(idf).collect()
    )

    weights = term_counts.counts * np.array(
        [idfs.get(term_id, 0) for term_id in term_counts.members.tolist()], np.int64
    )
    boundaries = term_counts.owners.searchsorted(np.arange(1, len(rows)))
    columns = (
        np.split(column, boundaries)
        for column in (term_counts.members, term_counts.keys(), weights)
    )
    return term_counts.terms, [
        (row.query, *fields) for row, *fields in zip(rows, *columns)
    ]


def _top_k_per_partition(
    schema: pa.Schema,
    asked: Broadcast,
    corpus: CorpusStats,
    rule: Bm25,
    top: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    terms, queries = asked.value
    collectors = [TopKCollector(Query(*fields), top) for fields in queries]
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = IndexBlock(row, terms, corpus, rule)
        for collector in collectors:
            collector.offer(block)
    hits = [
        dict(zip(schema.names, (collector.query.number, *hit)))
        for collector in collectors
        for hit in collector.hits
    ]
    yield pa.RecordBatch.from_pylist(hits, schema)
