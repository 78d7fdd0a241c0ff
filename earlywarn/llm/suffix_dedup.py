"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

Sorting all suffixes would shuffle each byte hundreds of times. Instead, every window of ``length`` bytes selects a
content-defined *anchor* (its minimizer), so identical windows select the same one, and only suffixes that start at
anchors are sorted. Each suffix carries the left and right context covered by its windows, which keeps the result exact.

Text made of short words can be many words long but only a few bytes, so word n-grams are also treated as windows.
These *passages* mostly reuse existing anchors and are matched using the same sort.

1. Count prefix fingerprints and filter out anchors with a unique prefix, since they cannot match.
2. Range-partition the remaining suffixes by prefix, using splitters from a bounded sample. For hot prefixes, the rest
   of the suffix is added to the partition key to spread a frequent passage over many buckets and avoid skew.
3. Sort each bucket with multikey quicksort, and find identical windows from the longest common prefix (LCP) of
   adjacent suffixes.
4. Compare windows on a bucket boundary with those in other buckets using 128-bit digests.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from earlywarn.llm.words import WHITE_SPACE, text_slices
from earlywarn.storage import ddl_to_arrow_schema, checkpoint

_KEY_FIELD = "key struct<doc_id: bigint, text_hash: bigint>"
_RANGES_TYPE = "array<struct<start: int, end: int>>"
PREFIX_SCHEMA = f"""{_KEY_FIELD}, fingerprints array<bigint>, counts array<int>,
    samples array<struct<fingerprint: bigint, suffix: binary, tie: bigint>>"""
SUFFIX_SCHEMA = f"""{_KEY_FIELD}, anchors array<int>, suffix binary, preceding binary, passages binary,
    frequent boolean, bucket int"""
MATCH_SCHEMA = f"{_KEY_FIELD}, anchors array<int>, back int, ahead int, is_passage boolean, digest binary"
RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, removed {_RANGES_TYPE}, kept binary, cuts {_RANGES_TYPE}, cleaned binary"

# Skew threshold: suffixes sharing a prefix are spread across buckets once they exceed this fraction of a bucket.
PREFIX_FRACTION = 1 / 64

# Number of suffixes sampled per bucket, and the cap on the total sample size regardless of corpus size.
SAMPLES_PER_BUCKET = 32
MAX_SAMPLES = 131_072

# Number of passages materialized from a bucket at a time when computing digests.
DIGEST_BATCH_SIZE = 8_192

# Translation table that maps whitespace bytes to 0 and all other bytes to 1.
_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))


@dataclass(frozen=True)
class _WindowConfig:
    """Window sizes to compare: ``length`` bytes, or ``words`` whole words spanning fewer than ``length`` bytes."""

    length: int
    words: int

    @property
    def lead(self) -> int:
        """Prefix length: the minimum number of bytes from an anchor to the end of its window."""
        return max(8, min(64, self.length // 4, 2 * self.words - 1))

    @property
    def reach_type(self) -> np.dtype:
        """The dtype of the backward and forward byte extents packed into a suffix's ``passages`` column."""
        return np.min_scalar_type(self.length)


class _Anchor(NamedTuple):
    """An anchor at byte offset ``place``, with the combined byte range of its windows and the range of each passage."""

    place: int
    fingerprint: int
    start: int
    end: int
    passages: np.ndarray


class _SortedStrings(NamedTuple):
    """The dense rank of each string, plus the string lengths and LCP array (``shared``), both indexed by rank."""

    ranks: np.ndarray
    lengths: np.ndarray
    shared: np.ndarray


class _Matches(NamedTuple):
    """Spans around the anchors of ``rows``: confirmed duplicates if ``is_settled``, else cross-bucket candidates."""

    rows: np.ndarray
    back: np.ndarray
    ahead: np.ndarray
    is_settled: bool


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    bucket_suffixes: int = 32_768,
    passage_words: int = 51,
) -> DataFrame:
    """Remove every duplicated substring of at least ``length`` bytes from ``docs`` (``doc_id``, ``text``).

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never span documents. All
    occurrences are removed. ``bucket_suffixes`` is the approximate number of suffixes sorted per task; it does not
    affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges (``end`` is exclusive)
    and the ``kept`` bytes, which may contain partial UTF-8 characters. ``cuts`` and ``cleaned`` are the equivalents
    under a stricter rule that also removes exact duplicates of ``passage_words`` consecutive words. Words are split on
    ASCII whitespace.

    Null text is treated as empty, long texts are not truncated, and empty input returns no rows. Each row is a separate
    document regardless of its id, so duplicate rows match each other.
    """
    if length < 16 or passage_words < 5:
        raise ValueError("strings of fewer than 16 bytes or 5 words repeat by chance")
    rule = _WindowConfig(length, passage_words)

    texts = docs.select(
        struct(
            col("doc_id").cast("long").alias("doc_id"),
            xxhash64("text").alias("text_hash"),
        ).alias("key"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    ).withColumn("tie", xxhash64("key"))
    stride = max(bucket_suffixes // SAMPLES_PER_BUCKET, 1)
    fingerprinted = checkpoint(
        texts.mapInArrow(
            partial(
                _fingerprint_prefixes, ddl_to_arrow_schema(PREFIX_SCHEMA), rule, stride
            ),
            PREFIX_SCHEMA,
        )
    )
    prefixes = fingerprinted.select(
        "key",
        inline(arrays_zip("fingerprints", "counts")).alias(
            "fingerprint", "occurrences"
        ),
    )

    # Checkpoint so that both sides of the join are plain shuffles and AQE can split partitions skewed by a hot prefix.
    repeated_prefixes = checkpoint(
        prefixes.groupBy("fingerprint")
        .agg(F.sum("occurrences").alias("total"))
        .where(col("total") > 1)
    ).withColumn("frequent", col("total") > max(bucket_suffixes * PREFIX_FRACTION, 2))
    candidates = (
        prefixes.join(repeated_prefixes, "fingerprint")
        .groupBy("key")
        .agg(
            collect_set("fingerprint").alias("repeated"),
            collect_set(when(col("frequent"), col("fingerprint"))).alias("frequent"),
        )
    )

    spark = docs.sparkSession
    suffix_count = repeated_prefixes.agg(F.sum("total")).first()[0] or 0
    sample = _collect_sorted_sample(
        fingerprinted.select(inline("samples")),
        repeated_prefixes,
        rule.lead,
        expected=suffix_count // stride,
    )
    min_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), len(sample) // 4
    )
    bucket_count = max(suffix_count // bucket_suffixes + 1, min_buckets)
    range_count = max(min(bucket_count, len(sample)), 1)
    splitters = spark.sparkContext.broadcast(
        [sample[len(sample) * i // range_count] for i in range(1, range_count)]
    )
    # If the sample yields too few splitters, hash-partition each range into several buckets by prefix.
    ways = math.ceil(bucket_count / range_count)
    matches = (
        texts.join(candidates, "key")
        .mapInArrow(
            partial(
                _extract_suffixes,
                ddl_to_arrow_schema(SUFFIX_SCHEMA),
                rule,
                splitters,
                ways,
            ),
            SUFFIX_SCHEMA,
        )
        .repartitionById(range_count * ways, "bucket")
        .mapInArrow(
            partial(_match_in_bucket, ddl_to_arrow_schema(MATCH_SCHEMA), rule),
            MATCH_SCHEMA,
        )
    )

    # Each bucket emits a given digest at most once. Matches without a digest are already confirmed and pass through.
    is_confirmed = isnull("digest")
    digest_window = Window.partitionBy("digest", when(is_confirmed, col("key")))
    start = col("anchor") - col("back")
    end = col("anchor") + col("ahead")
    span = struct(start.alias("start"), end.alias("end"), "is_passage")
    spans = (
        matches.withColumn("buckets", F.count("*").over(digest_window))
        .where(is_confirmed | (col("buckets") > 1))
        .withColumn("anchor", explode("anchors"))
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    return texts.join(spans, "key", "left").mapInArrow(
        partial(_remove_spans_from_batches, ddl_to_arrow_schema(RESULT_SCHEMA)),
        RESULT_SCHEMA,
    )


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings from each document and report the ``removed`` byte ranges.

    ``kept_sha256`` is the hash of the remaining bytes. ``text`` also excludes duplicated passages of over 50 words, and
    ``n_cut`` and ``cuts`` cover both kinds of removal. In ``text``, partial UTF-8 characters are replaced with U+FFFD.
    """

    def format_ranges(col_name: str) -> Column:
        return array_join(
            transform(col_name, lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias(col_name)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_strings(docs, length=400, passage_words=51).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        format_ranges("removed"),
        (col("n_bytes") - F.length("cleaned")).alias("n_cut"),
        format_ranges("cuts"),
        make_valid_utf8(col("cleaned").cast("string")).alias("text"),
    )


def _collect_sorted_sample(
    samples: DataFrame, repeated_prefixes: DataFrame, prefix_length: int, expected: int
) -> Sequence[tuple[bytes, int]]:
    """Collect the sorted range keys of up to ``MAX_SAMPLES`` sampled suffixes with repeated prefixes."""
    subsample = (
        samples.where(
            xxhash64("fingerprint", "tie") % (2 * expected // MAX_SAMPLES + 1) == 0
        )
        .join(repeated_prefixes, "fingerprint")
        .select("suffix", "tie", "frequent")
        .limit(MAX_SAMPLES)
    )
    return sorted(
        _range_key(bytes(suffix), tiebreaker, is_frequent, prefix_length)
        for suffix, tiebreaker, is_frequent in subsample.collect()
    )


def _range_key(
    suffix: bytes, tiebreaker: int, is_frequent: bool, prefix_length: int
) -> tuple[bytes, int]:
    """Return the range partition key: the prefix or, for hot prefixes, the full suffix and a document tiebreaker."""
    return (suffix, tiebreaker) if is_frequent else (suffix[:prefix_length], 0)


def _find_passages(text: bytes, rule: _WindowConfig) -> np.ndarray:
    """Return the byte ranges of word n-grams shorter than ``rule.length``. Byte windows cover the longer ones."""
    in_word = np.frombuffer((b" %b " % text).translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    ends = boundaries[2 * rule.words - 1 :: 2]
    starts = boundaries[: 2 * len(ends) : 2]
    return np.column_stack([starts, ends])[ends - starts < rule.length]


def _group_windows_by_anchor(minimizers: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Group consecutive windows by minimizer into (anchor offset, first window index, exclusive end index) tuples."""
    run_starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()][
        : len(minimizers)
    ]
    return zip(
        (minimizers[run_starts] & 0xFFFFFFFF).tolist(),
        run_starts,
        [*run_starts[1:], len(minimizers)],
    )


def _select_anchors(text: bytes, rule: _WindowConfig) -> Iterator[_Anchor]:
    """Yield anchors: per window, the leftmost offset with the lowest 8-byte hash among those where a prefix fits."""
    prefix_length = rule.lead
    passages = _find_passages(text, rule)
    if len(text) < rule.length and not len(passages):
        return
    offsets = np.arange(len(text) - prefix_length + 1, dtype=np.uint64)
    eight_bytes = np.ndarray(len(offsets), "<u8", text, strides=(1,))
    hashes = (eight_bytes * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(
        0xFFFFFFFF00000000
    ) | offsets

    minimizers, covered, candidate_count = hashes, 1, rule.length - prefix_length + 1
    while covered < candidate_count:
        step = min(covered, candidate_count - covered)
        minimizers, covered = (
            np.minimum(minimizers[:-step], minimizers[step:]),
            covered + step,
        )
    ranges_by_anchor = {
        offset: (first, stop - 1 + rule.length)
        for offset, first, stop in _group_windows_by_anchor(minimizers)
    }

    # Pad by one element to keep reduceat's end indices in bounds. Skip odd results, which fall between two ranges.
    minimizers = np.minimum.reduceat(
        np.append(hashes, hashes[:1]), (passages - [0, prefix_length - 1]).ravel()
    )[::2]
    passages_by_anchor = {
        offset: passages[first:stop]
        for offset, first, stop in _group_windows_by_anchor(minimizers)
    }

    for offset in sorted(ranges_by_anchor | passages_by_anchor):
        anchor_passages = passages_by_anchor.get(offset, passages[:0])
        bounds = [
            *ranges_by_anchor.get(offset, ()),
            *anchor_passages[:1, 0].tolist(),
            *anchor_passages[-1:, 1].tolist(),
        ]
        fingerprint = (
            xxhash.xxh3_64_intdigest(text[offset : offset + prefix_length]) >> 1
        )
        yield _Anchor(offset, fingerprint, min(bounds), max(bounds), anchor_passages)


def _fingerprint_prefixes(
    schema: pa.Schema,
    rule: _WindowConfig,
    stride: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each text's anchors by prefix fingerprint and sample about one in ``stride`` suffixes."""
    for batch in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        counters, samples = [], []
        for text, tiebreaker in zip(
            batch["text"].to_pylist(), batch["tie"].to_pylist()
        ):
            anchors = list(_select_anchors(text, rule))
            counters.append(Counter(anchor.fingerprint for anchor in anchors))
            sampled = {
                fp: text[offset:end]
                for offset, fp, _, end, _ in anchors
                if (fp ^ tiebreaker) % stride == 0
            }
            samples.append([(*sample, tiebreaker) for sample in sampled.items()])
        fingerprints = [list(counter) for counter in counters]
        counts = [list(counter.values()) for counter in counters]
        yield pa.record_batch(
            [batch["key"], fingerprints, counts, samples], schema=schema
        )


def _extract_suffixes(
    schema: pa.Schema,
    rule: _WindowConfig,
    splitters: Broadcast,
    ways: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the suffix, reversed ``preceding`` bytes and ``bucket`` for each anchor with a repeated prefix.

    Anchors in the same text with identical context share a row, which keeps the output small for periodic texts.
    """
    for batch in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        anchor_offsets = defaultdict(list)
        for row, (text, tiebreaker) in enumerate(
            zip(batch["text"].to_pylist(), batch["tie"].to_pylist())
        ):
            repeated, frequent = (
                set(batch[name][row].values.to_numpy().tolist())
                for name in ("repeated", "frequent")
            )
            for offset, fingerprint, start, end, passages in _select_anchors(
                text, rule
            ):
                if fingerprint in repeated:
                    suffix = text[offset:end]
                    is_frequent = fingerprint in frequent
                    range_id = bisect_right(
                        splitters.value,
                        _range_key(suffix, tiebreaker, is_frequent, rule.lead),
                    )
                    bucket = range_id * ways + fingerprint % ways
                    extents = (
                        np.abs(passages - offset).astype(rule.reach_type).tobytes()
                    )
                    anchor_offsets[
                        row,
                        suffix,
                        text[start:offset][::-1],
                        extents,
                        is_frequent,
                        bucket,
                    ].append(offset)
        rows, *columns = map(list, zip(*anchor_offsets))
        yield pa.record_batch(
            [batch["key"].take(rows), list(anchor_offsets.values()), *columns],
            schema=schema,
        )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick 1997).

    Each range is three-way partitioned on one column of a pivot row, and only the equal partition advances to the next
    column. All active ranges are partitioned in the same step to keep the work vectorized.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start, size, depth = np.array([[0], [len(keys)], [0]])
    while (is_active := (size > 1) & (depth < keys.shape[1])).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        range_ids = np.repeat(np.arange(len(size)), size)
        positions = (
            np.arange(len(range_ids)) + (start - np.cumsum(size) + size)[range_ids]
        )
        pivot = keys[order[start + rng.integers(size)], depth][range_ids]
        value = keys[order[positions], depth[range_ids]]
        partition_ids = 3 * range_ids + (value >= pivot) + (value > pivot)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        sizes = np.bincount(partition_ids, minlength=3 * len(size)).reshape(-1, 3)
        start = (start[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        size = sizes.ravel()
        depth = (depth[:, None] + [0, 1, 0]).ravel()
    return order


def _sort_strings(strings: pa.Array) -> _SortedStrings:
    encoded = strings.dictionary_encode()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()
    width = 8 * (int(lengths.max()) // 8 + 2)
    padded = (
        np.array(encoded.dictionary.to_pylist(), f"S{width}")
        .view(np.uint8)
        .reshape(-1, width)
    )
    # Pack eight bytes per sort key. The last key is the length, which distinguishes trailing zero bytes from padding.
    keys = padded.view(">u8")
    keys[:, -1] = lengths
    order = multikey_quicksort(keys)

    padded, lengths = padded[order], lengths[order]
    lcp = np.minimum(
        (padded[1:] != padded[:-1]).argmax(axis=1),
        np.minimum(lengths[1:], lengths[:-1]),
    )
    return _SortedStrings(
        np.argsort(order)[encoded.indices.to_numpy()],
        lengths,
        np.concatenate([[0], lcp]),
    )


class _SuffixBucket:
    """A bucket of suffixes, sorted separately by the bytes after and before their anchors.

    Two windows with the same relative anchor offset are equal if both their suffixes and their preceding bytes match
    within the window. Only a hot prefix on a bucket boundary can have more suffixes in other buckets.
    """

    def __init__(self, suffixes: pa.RecordBatch, rule: _WindowConfig) -> None:
        self._suffixes, self._rule = suffixes, rule
        self._after = _sort_strings(suffixes["suffix"])
        self._before = _sort_strings(suffixes["preceding"])
        self._copies = pc.list_value_length(suffixes["anchors"]).to_numpy()
        self._frequent = suffixes["frequent"].to_numpy(zero_copy_only=False)

    def match_bytes(self) -> Iterator[_Matches]:
        after = self._after
        before = self._before
        length = self._rule.length
        size = len(self._suffixes)
        # Deduplicate anchors by their left and right context so that each context is compared once.
        _, rows, context_ids = np.unique(
            after.ranks * size + before.ranks, return_index=True, return_inverse=True
        )
        counts = np.bincount(context_ids, self._copies)
        is_frequent = self._frequent[rows]
        suffix_ranks = after.ranks[rows]
        preceding_ranks = before.ranks[rows]
        min_back = length - after.lengths[suffix_ranks]
        max_back = before.lengths[preceding_ranks]

        extent_back, extent_ahead = np.zeros((2, len(rows)), np.int32)
        for back in range(length - self._rule.lead + 1):
            ahead = length - back
            windows = np.flatnonzero((min_back <= back) & (back <= max_back))
            run_ids = np.cumsum(after.shared < ahead)
            window_runs = run_ids[suffix_ranks[windows]]
            content_keys = (
                window_runs * (size + 1)
                + np.cumsum(before.shared < back)[preceding_ranks[windows]]
            )
            _, first_indices, group_ids = np.unique(
                content_keys, return_index=True, return_inverse=True
            )
            duplicates = windows[np.bincount(group_ids, counts[windows])[group_ids] > 1]
            extent_back[duplicates] = back
            extent_ahead[duplicates] = np.maximum(extent_ahead[duplicates], ahead)

            on_boundary = is_frequent[windows] & (
                (window_runs == run_ids[0]) | (window_runs == run_ids[-1])
            )
            if len(
                candidates := rows[windows[first_indices[on_boundary[first_indices]]]]
            ):
                yield _Matches(
                    candidates,
                    np.full(len(candidates), back),
                    np.full(len(candidates), ahead),
                    is_settled=False,
                )

        confirmed = np.flatnonzero(extent_ahead[context_ids])
        yield _Matches(
            confirmed,
            extent_back[context_ids[confirmed]],
            extent_ahead[context_ids[confirmed]],
            is_settled=True,
        )

    def match_passages(self) -> Iterator[_Matches]:
        passages = self._suffixes["passages"]
        dtype = self._rule.reach_type
        back, ahead = (
            np.frombuffer(b"".join(passages.to_pylist()), dtype).reshape(-1, 2).T
        )
        rows = np.repeat(
            np.arange(len(passages)),
            pc.binary_length(passages).to_numpy() // (2 * dtype.itemsize),
        )
        (left_ids, _), (right_ids, on_boundary) = _locate_prefixes(
            self._before, rows, back
        ), _locate_prefixes(self._after, rows, ahead)
        _, first_indices, group_ids = np.unique(
            left_ids * len(rows) + right_ids, return_index=True, return_inverse=True
        )

        candidates = first_indices[(self._frequent[rows] & on_boundary)[first_indices]]
        for batch in np.array_split(
            candidates, len(candidates) // DIGEST_BATCH_SIZE + 1
        ):
            yield _Matches(rows[batch], back[batch], ahead[batch], is_settled=False)

        is_duplicate = np.bincount(group_ids, self._copies[rows])[group_ids] > 1
        confirmed, row_starts = np.unique(rows[is_duplicate], return_index=True)
        extents = (
            np.maximum.reduceat(side[is_duplicate], row_starts)
            for side in (back, ahead)
        )
        yield _Matches(confirmed, *extents, is_settled=True)

    def digests(self, windows: _Matches) -> list[bytes]:
        """Hash each window, seeding with the anchor offset so a window containing two anchors cannot match itself."""
        contexts = (
            self._suffixes[name].take(windows.rows).to_pylist()
            for name in ("preceding", "suffix")
        )
        return [
            xxhash.xxh3_128_digest(before[:back] + after[:ahead], seed=back)
            for before, after, back, ahead in zip(
                *contexts, windows.back.tolist(), windows.ahead.tolist()
            )
        ]


def _locate_prefixes(
    strings: _SortedStrings, rows: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each prefix, and whether the first or last sorted string starts with it."""
    representatives = np.zeros(len(rows), np.int64)
    on_boundary = np.zeros(len(rows), bool)
    size_order = np.argsort(sizes, kind="stable")
    run_representatives = np.zeros(len(strings.shared) + 1, np.int64)
    unique_sizes, group_starts = np.unique(sizes[size_order], return_index=True)
    for size, prefixes in zip(
        unique_sizes.tolist(), np.split(size_order, group_starts[1:])
    ):
        run_ids = np.cumsum(strings.shared < size)
        prefix_runs = run_ids[strings.ranks[rows[prefixes]]]
        run_representatives[prefix_runs] = prefixes
        representatives[prefixes], on_boundary[prefixes] = run_representatives[
            prefix_runs
        ], (prefix_runs == run_ids[0]) | (prefix_runs == run_ids[-1])
    return representatives, on_boundary


def _match_in_bucket(
    schema: pa.Schema, rule: _WindowConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the ``back`` and ``ahead`` extents of duplicated byte windows and passages around each anchor.

    Rows with a ``digest`` are candidate windows that may have duplicates in other buckets.
    """
    batches = list(batches)
    if not batches:
        return
    suffixes = pa.concat_batches(batches)
    bucket = _SuffixBucket(suffixes, rule)
    doc_anchors = suffixes.select(["key", "anchors"])
    for is_passage, match_batches in (
        (False, bucket.match_bytes()),
        (True, bucket.match_passages()),
    ):
        for matches in match_batches:
            if count := len(matches.rows):
                digests = (
                    [None] * count if matches.is_settled else bucket.digests(matches)
                )
                match_columns = [
                    matches.back,
                    matches.ahead,
                    pa.repeat(is_passage, count),
                    digests,
                ]
                yield pa.record_batch(
                    [*doc_anchors.take(matches.rows).columns, *match_columns],
                    schema=schema,
                )


def _remove_spans(
    text: bytes, spans: Iterable[dict]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted spans that overlap or touch, and return the merged ranges and the remaining text."""
    starts, ends = [], []
    for span in spans:
        if ends and span["start"] <= ends[-1]:
            ends[-1] = max(ends[-1], span["end"])
        else:
            starts.append(span["start"])
            ends.append(span["end"])
    return list(zip(starts, ends)), b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, None])
    )


def _remove_spans_from_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        results = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            byte_window_spans = [span for span in spans or [] if not span["is_passage"]]
            results.append(
                (
                    *_remove_spans(text, byte_window_spans),
                    *_remove_spans(text, spans or []),
                )
            )
        sizes = pc.binary_length(batch["text"])
        yield pa.record_batch(
            [batch["key"].field("doc_id"), sizes, *map(list, zip(*results))],
            schema=schema,
        )
