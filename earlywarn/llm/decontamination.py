"""Detect and remove benchmark contamination in training text using a generalised suffix automaton.

The automaton accepts every contiguous word sequence of every benchmark item. Scanning a document yields the longest
match ending at each word.

For a small benchmark, the automaton is broadcast and the documents are never shuffled. A larger benchmark is
partitioned by item, and a join on window (n-gram) hashes routes each text to only the partitions it matches. The number
of passes over the documents therefore does not grow with the benchmark, and both strategies give the same result.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bit_or,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from earlywarn.llm.words import NOT_ALPHANUMERIC, WordBatch, split_words, text_slices
from earlywarn.scaling import join_lookup, compute_salt
from earlywarn.storage import ddl_to_arrow_schema, checkpoint

FINDING_TYPE = (
    "struct<n_words: bigint, longest_match: int, item_ids: array<string>, "
    "spans: array<struct<first_word: int, end_word: int, start: int, end: int>>>"
)
WINDOW_SCHEMA = "part bigint, size bigint, window bigint, slot bigint, bits bigint"
PROBE_SCHEMA = "digest binary, bytes int, window bigint"

# Maximum number of 64-bit slots (32 MB) in a large benchmark's Bloom filter. Saturation only adds false positives.
BLOOM_FILTER_SLOTS = 2**22

# Approximate ratio of the text a task scans to the size of the benchmark partition it builds an automaton for.
TEXT_PER_PART = 16


class SuffixAutomaton(NamedTuple):
    """A suffix automaton over word ids. State 0 is the empty sequence, and the lists are indexed by state."""

    window: int
    vocabulary: pa.Array
    moves: list[dict[int, int]]
    # The length of each state's longest sequence, and its suffix link.
    longest: list[int]
    link: list[int]
    # Window length and item ids for states that contain a window, and each state's next such state via suffix links.
    windows: dict[int, tuple[int, set[str | None]]]
    next_window: list[int]
    # Sorted codes of all bigrams, and the length of the shortest window containing each word.
    pairs: np.ndarray
    shortest: np.ndarray


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    part_bytes: int = 2**21,
) -> DataFrame:
    """Add a ``leak`` struct to ``docs_df`` (``text``) with its matches in ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word is a hit if it lies
    in a match of ``window`` words, or of a whole shorter item. Each automaton indexes about ``part_bytes`` of items.

    ``leak`` has ``n_words``, ``n_hit``, the ``longest_match`` in words (0 without a hit), the ``item_ids`` as sorted
    strings, and the matched ``spans`` as end-exclusive word and byte offsets. ``clean_text`` has those spans removed.
    A document whose fraction of hits exceeds ``max_coverage`` is marked ``rejected``, and its ``clean_text`` is null.

    Other columns pass through, and an existing ``leak`` column is replaced. Null text in either input has no words.
    Items sharing an id count as one, and an item with a null id causes hits but is not listed. An empty benchmark
    matches nothing. Long texts are not truncated, duplicate documents get the same result, and an empty ``docs_df``
    returns no rows.
    """
    if min(window, part_bytes) < 1:
        raise ValueError("window and part_bytes must be positive")
    items_df = benchmark_df.select(col("item_id").cast("string"), "text")
    item_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws("", "item_id", "text")) + 1)).first()[
            0
        ]
        or 0
    )
    if item_bytes <= part_bytes:
        findings_df = docs_df.withColumn("leak", lit(None).cast(FINDING_TYPE))
        unscanned_items_df = items_df
    else:
        findings_df = _scan_in_parts(docs_df, items_df, window, item_bytes, part_bytes)
        unscanned_items_df = items_df.limit(0)

    # Broadcast a plain tuple so that executors without this package can deserialise it.
    automaton_bc = docs_df.sparkSession.sparkContext.broadcast(
        tuple(build_automaton(unscanned_items_df.toArrow(), window))
    )
    finding_type = ddl_to_arrow_schema(f"leak {FINDING_TYPE}").field("leak").type

    @arrow_udf(FINDING_TYPE)
    def scan(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        return pa.array(
            _scan_texts(SuffixAutomaton(*automaton_bc.value), texts, prior_findings),
            finding_type,
        )

    # Mark the UDF nondeterministic, or Spark would run it once for a downstream filter and again for the projection.
    findings_df = findings_df.withColumn(
        "leak", scan.asNondeterministic()("text", "leak")
    )
    spans = col("leak.spans")

    def extract_clean_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text_bytes))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    rejected = n_hit > max_coverage * col("leak.n_words")
    # The single-element array casts the text to binary once, rather than once per segment.
    segments = transform(array(col("text").cast("binary")), extract_clean_segments)[0]
    clean_text = when(~rejected & isnotnull("text"), array_join(segments, ""))
    result_fields = [
        n_hit.alias("n_hit"),
        rejected.alias("rejected"),
        clean_text.alias("clean_text"),
    ]
    return findings_df.withColumn("leak", struct("leak.*", *result_fields))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark contamination statistics for each document, using a ten-word window."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate(docs_df, benchmark_df, window=10).select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.item_ids").cast("long").alias("n_items"),
        sha2(array_join("leak.item_ids", ","), 256).alias("items_sha256"),
        (col("leak.n_hit") > 0).alias("contaminated"),
        "leak.longest_match",
    )


def build_automaton(items: pa.Table, window: int) -> SuffixAutomaton:
    """Build the suffix automaton of all items (Blumer et al. 1985) and mark the states that contain a window."""
    words = split_words(
        items["text"].combine_chunks(), NOT_ALPHANUMERIC, fold_case=True
    )
    encoded = words.values.dictionary_encode()
    sequences = [
        word_ids.tolist()
        for word_ids in np.split(encoded.indices.to_numpy(), words.first[1:])[:-1]
    ]
    transitions, max_length, link = [{}], [0], [-1]

    def add_state(
        length: int, suffix_link: int, state_transitions: dict[int, int]
    ) -> int:
        transitions.append(state_transitions)
        max_length.append(length)
        link.append(suffix_link)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the target of ``state`` on ``word``, cloning it if its length exceeds ``max_length[state] + 1``."""
        target = transitions[state][word]
        if max_length[target] == max_length[state] + 1:
            return target
        link[target] = clone = add_state(
            max_length[state] + 1, link[target], dict(transitions[target])
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    for sequence in sequences:
        last = 0
        for word in sequence:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state(max_length[last] + 1, 0, {})
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, word)

    windows = {}
    bigrams = {-1}
    min_window_sizes = np.full(len(encoded.dictionary), window)
    for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
        state, size = 0, min(window, len(sequence))
        for count, word in enumerate(sequence, 1):
            state = transitions[state][word]
            while max_length[link[state]] >= size:
                state = link[state]
            if count >= size:
                windows.setdefault(state, (size, set()))[1].add(item_id)
        bigrams.update(word << 32 | next_word for word, next_word in pairwise(sequence))
        min_window_sizes[sequence] = np.minimum(min_window_sizes[sequence], size)

    next_window = [0] * len(transitions)
    for state in sorted(range(1, len(transitions)), key=max_length.__getitem__):
        next_window[state] = (
            link[state] if link[state] in windows else next_window[link[state]]
        )
    bigram_codes = np.array(sorted(bigrams))
    return SuffixAutomaton(
        window,
        encoded.dictionary,
        transitions,
        max_length,
        link,
        windows,
        next_window,
        bigram_codes,
        min_window_sizes,
    )


def _scan_in_parts(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int,
    item_bytes: int,
    part_bytes: int,
) -> DataFrame:
    """Scan ``docs_df`` against a partitioned benchmark and add the unmerged findings as ``leak``.

    Hashes only route texts to partitions, so a collision adds work but never changes the result. DataFrames are
    checkpointed before joins that a frequent window or text could skew, so that adaptive execution can split them.
    """
    part_count = item_bytes // part_bytes + 1
    slot_count = min(item_bytes // 16 + 1, BLOOM_FILTER_SLOTS)
    window_schema = ddl_to_arrow_schema(WINDOW_SCHEMA)
    probe_schema = ddl_to_arrow_schema(PROBE_SCHEMA)
    finding_type = ddl_to_arrow_schema(f"leak {FINDING_TYPE}").field("leak").type

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words = split_words(batch["text"], NOT_ALPHANUMERIC, fold_case=True)
            window_sizes = np.minimum(np.diff(words.first), window)
            for size, hashes, rows in _ngram_hashes(words, set(window_sizes.tolist())):
                hashes = hashes[window_sizes[rows] == size]
                rows = rows[window_sizes[rows] == size]
                columns = [
                    batch["part"].take(rows),
                    window_sizes[rows],
                    hashes,
                    *_bloom_filter_bits(hashes, slot_count),
                ]
                yield pa.record_batch(columns, schema=window_schema)

    items_df = items_df.distinct().withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(part_count))
    )
    windows_df = checkpoint(items_df.mapInArrow(hash_windows, WINDOW_SCHEMA).distinct())
    sizes = set(windows_df.agg(collect_set("size")).first()[0])
    slot_masks = windows_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(slot_count, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    bloom_filter_bc = docs_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_bloom_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words = split_words(batch["text"], NOT_ALPHANUMERIC, fold_case=True)
            for _, hashes, rows in _ngram_hashes(words, sizes):
                slots, bits = _bloom_filter_bits(hashes, slot_count)
                is_candidate = bloom_filter_bc.value[slots] & bits == bits
                candidates = batch.select(["digest", "bytes"]).take(rows[is_candidate])
                yield pa.record_batch(
                    [*candidates.columns, hashes[is_candidate]], schema=probe_schema
                )

    def scan_block(block: pa.Table, items: pa.Table) -> pa.Table:
        findings = _scan_texts(
            build_automaton(items, window),
            block["text"].combine_chunks(),
            pa.nulls(len(block)),
        )
        return pa.table(
            {"digest": block["digest"], "leak": pa.array(findings, finding_type)}
        )

    digest = unhex(sha2("text", 256))
    texts_df = docs_df.select(
        digest.alias("digest"), octet_length("text").alias("bytes"), "text"
    )
    matched_parts_df = checkpoint(
        texts_df.mapInArrow(probe_bloom_filter, PROBE_SCHEMA)
        .join(windows_df, "window")
        .select("digest", "bytes", "part")
        .distinct()
    )

    # Split the texts matching each benchmark partition into blocks, and replicate its items to every block.
    block_count = ceil(F.sum("bytes") / (TEXT_PER_PART * part_bytes))
    block_counts_df = checkpoint(
        matched_parts_df.groupBy("part").agg(block_count.alias("blocks"))
    )
    routes_df = checkpoint(
        join_lookup(
            matched_parts_df, block_counts_df, "part", compute_salt("digest")
        ).select("digest", "part", pmod(xxhash64("digest"), "blocks").alias("block"))
    )
    routed_texts_df = (
        texts_df.join(routes_df, "digest")
        .select("part", "block", "text")
        .distinct()
        .withColumn("digest", digest)
    )
    replicated_items_df = items_df.join(block_counts_df, "part").withColumn(
        "block", explode(F.sequence(lit(0), col("blocks") - 1))
    )
    leak_agg = struct(
        "digest",
        F.max("leak.longest_match").alias("longest_match"),
        flatten(collect_set("leak.item_ids")).alias("item_ids"),
        flatten(collect_set("leak.spans")).alias("spans"),
    )
    findings_df = checkpoint(
        routed_texts_df.groupBy("part", "block")
        .cogroup(replicated_items_df.groupBy("part", "block"))
        .applyInArrow(scan_block, f"digest binary, leak {FINDING_TYPE}")
        .groupBy("digest")
        .agg(leak_agg.alias("leak"))
        .select("leak")
    )
    return docs_df.drop("leak").join(findings_df, digest == col("leak.digest"), "left")


def _ngram_hashes(
    words: WordBatch, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n in ``sizes``, yield n, the hashes of all word n-grams, and the row index of each n-gram."""
    encoded = words.values.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    hashes = np.zeros(len(rows) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = (hashes[:-1] + word_hashes[size - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
        if size in sizes:
            valid_starts = np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :])
            yield size, hashes[valid_starts].view(np.int64), rows[valid_starts]


def _bloom_filter_bits(
    hashes: np.ndarray, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter slot and the mask of the three bits it sets."""
    first, second, third = (1 << (hashes >> shift & 63) for shift in (40, 48, 56))
    return (hashes & 0xFFFFFFFFFF) % slot_count, first | second | third


def _scan_texts(
    automaton: SuffixAutomaton, texts: pa.Array, prior_findings: pa.Array
) -> list[tuple]:
    """Scan each text and merge its matches with the ``prior_findings`` of other automata."""
    findings = []
    for row_slice in text_slices(texts):
        words = split_words(texts[row_slice], NOT_ALPHANUMERIC, fold_case=True)
        candidate_spans = _find_candidate_spans(automaton, words)
        for row, prior_finding in enumerate(prior_findings[row_slice].to_pylist()):
            findings.append(
                _scan_text(automaton, words, row, candidate_spans[row], prior_finding)
            )
    return findings


def _find_candidate_spans(
    automaton: SuffixAutomaton, words: WordBatch
) -> dict[int, list[tuple[int, list[int]]]]:
    """Return the spans that may contain a window, keyed by row, as (start word offset, word ids).

    No match can cross a bigram that is absent from the benchmark, so the automaton can skip most of a text.
    """
    word_ids = (
        pc.index_in(words.values, automaton.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    positions = np.flatnonzero(word_ids >= 0)
    word_ids = word_ids[positions]
    rows = np.searchsorted(words.first, positions, "right") - 1
    candidate_spans = defaultdict(list)
    if not len(positions):
        return candidate_spans

    continues_span = (np.diff(positions) == 1) & (np.diff(rows) == 0)
    adjacent = np.flatnonzero(continues_span)
    bigram_codes = word_ids[adjacent] << 32 | word_ids[adjacent + 1]
    continues_span[adjacent] = (
        automaton.pairs[np.searchsorted(automaton.pairs, bigram_codes, "right") - 1]
        == bigram_codes
    )
    starts = np.concatenate([[0], np.flatnonzero(~continues_span) + 1])
    lengths = np.diff(starts, append=len(positions))
    meets_min_length = lengths >= np.minimum.reduceat(
        automaton.shortest[word_ids], starts
    )
    for start, length in zip(
        starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
    ):
        row = int(rows[start])
        candidate_spans[row].append(
            (
                int(positions[start] - words.first[row]),
                word_ids[start : start + length].tolist(),
            )
        )
    return candidate_spans


def _iter_longest_matches(
    automaton: SuffixAutomaton, word_ids: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield the state and length of the longest match ending at each word."""
    state = match_length = 0
    for word in word_ids:
        while word not in automaton.moves[state]:
            state = automaton.link[state]
            match_length = automaton.longest[state]
        state = automaton.moves[state][word]
        match_length = match_length + 1
        yield state, match_length


def _scan_text(
    automaton: SuffixAutomaton,
    words: WordBatch,
    row: int,
    candidate_spans: list[tuple[int, list[int]]],
    prior_finding: dict[str, Any] | None,
) -> tuple[int, int, list[str], list[tuple[int, int, int, int]]]:
    """Scan one text, merge in ``prior_finding``, and return the fields of ``FINDING_TYPE``."""
    longest_match = 0
    item_ids = set()
    hits = []
    seen = set()
    if prior_finding:
        longest_match = prior_finding["longest_match"]
        item_ids = set(prior_finding["item_ids"])
        hits = [
            (span["first_word"], span["end_word"]) for span in prior_finding["spans"]
        ]

    for start, word_ids in candidate_spans:
        for end, (state, match_length) in enumerate(
            _iter_longest_matches(automaton, word_ids), start + 1
        ):
            if (
                state not in automaton.windows
                or automaton.windows[state][0] > match_length
            ):
                state = automaton.next_window[state]
            if state:
                size = automaton.windows[state][0]
                hits.append((end - size, end))
                # A short item may be a suffix of a longer match with another item that is still too short to be a hit.
                longest_match = max(
                    longest_match, match_length if size == automaton.window else size
                )
            while state and state not in seen:
                seen.add(state)
                item_ids |= automaton.windows[state][1]
                state = automaton.next_window[state]

    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_offset = words.first[row]
    byte_offset = words.text_starts[row]
    spans = [
        (
            a,
            b,
            words.starts[word_offset + a] - byte_offset,
            words.ends[word_offset + b - 1] - byte_offset,
        )
        for a, b in merged
    ]
    return (
        words.first[row + 1] - word_offset,
        longest_match,
        sorted(item_ids - {None}),
        spans,
    )
