"""Find near duplicates with an exact Jaccard join on word shingles and adaptive prefixes (Wang, Li and Feng 2012).

Each shingle set is sorted by ascending document frequency. Two sets with an overlap of ``o`` shingles then share at
least ``m`` among the first ``size - o + m`` of each. A longer prefix costs more lookups but leaves fewer pairs to
verify, so ``m`` is chosen per text to minimise the estimated cost. The filters produce no false negatives.

A large cluster of near duplicates has too many pairs to enumerate. Each text is therefore first verified against one
likely match, which connects such clusters in linear time. The full join then only pairs texts not yet connected.

Shingles are compared by 64-bit hashes. Inputs to joins on skewed keys are materialised first, so that both sides are
plain shuffles whose skewed partitions adaptive query execution (AQE) can split.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from earlywarn.llm.copies import ROW_BYTES, with_duplicate_index
from earlywarn.llm.words import WHITE_SPACE, split_words
from earlywarn.scaling import join_lookup, compute_salt, estimate_task_count
from earlywarn.storage import ddl_to_arrow_schema, checkpoint, scratch_folder

# A node is a distinct text within a block. Of its ``size`` shingles, ``unique`` occur nowhere else. ``shared`` lists the
# rest, rarest first. It is populated on only one row per node, and only if there are enough to reach the threshold.
SHINGLE_SET_SCHEMA = "doc_id bigint, text_hash bigint, node bigint, size bigint, unique int, matches int, shared array<bigint>"

# A sender's counter keys and partial counts for a bucket or bucket range, and the frequency levels returned to it.
PARTIAL_COUNTS_SCHEMA = "sender bigint, bucket bigint, counters binary, counts binary"
LEVEL_RESPONSE_SCHEMA = "sender bigint, bucket bigint, levels binary"

# Frequencies are quantised to two levels per doubling. This maps a level to the number of other texts with the shingle.
OTHER_DOCS_BY_LEVEL = 2 ** (np.arange(128) / 2) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``max_matches`` caps the required prefix overlap, ``block_bytes`` is roughly how much text a task processes at a
    time, and ``fan_out`` caps the partial count rows emitted per block. These three do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 4
    block_bytes: int = 4 * 2**20
    fan_out: int = 4_096

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.max_matches, self.block_bytes, self.fan_out)
            < 1
        ):
            raise ValueError(
                "percent must lie between 1 and 100, and the other parameters must be positive"
            )

    def overlap_needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for two sets of these sizes to reach the similarity threshold."""
        return ceil(self.percent * (size + other_size) / (100 + self.percent))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width has one shingle.
    Null or blank texts have no shingles and never match. Very long texts are compared without truncation.

    Returns one row per input row: ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``is_first``, which flags one canonical id and text per group.

    Rows with null or duplicate ids are matched by text like any other. ``component_id`` is null only if every id in
    the group is null. Empty input returns no rows.
    """
    spark = docs.sparkSession
    salt = compute_salt("doc_id", "node")
    with scratch_folder(spark, "shingle-sets") as temp_dir:
        _build_ordered_shingle_sets(docs, config).write.option(
            "parquet.enable.dictionary", "false"
        ).parquet(f"{temp_dir}/sets")
        doc_nodes = spark.read.schema(SHINGLE_SET_SCHEMA).parquet(f"{temp_dir}/sets")
        shingle_sets = doc_nodes.where(isnotnull("matches"))

        initial_roots = connected_components(
            _verify_pairs(
                _find_likely_pairs(shingle_sets, config), shingle_sets, config
            ),
            f"{temp_dir}/gathered",
        )
        edges = _verify_pairs(
            _generate_candidate_pairs(shingle_sets, initial_roots, config),
            shingle_sets,
            config,
        ).select("node", "other")
        roots = connected_components(
            edges.unionByName(initial_roots), f"{temp_dir}/roots"
        )

        members = join_lookup(
            doc_nodes.select("doc_id", "text_hash", "size", "node"), roots, "node", salt
        )
        members = checkpoint(
            members.withColumn("group", coalesce("other", "node")).drop("other")
        )

    doc_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    canonical_docs = (
        members.where(col("size") > 0)
        .groupBy("group")
        .agg(F.min(doc_key).alias("first"), F.count("*").alias("members"))
        .where(col("members") > 1)
    )
    canonical_key = coalesce("first", doc_key)
    return join_lookup(members, canonical_docs, "group", salt).select(
        "doc_id",
        "text_hash",
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("is_first"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each matching pair of distinct texts once, as ``doc_id``, ``other_id`` and ``jaccard``.

    Each text is identified by its smallest id. Unlike the grouped output, the result is quadratic in group size.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "shingle-sets") as temp_dir:
        _build_ordered_shingle_sets(
            docs.groupBy("text").agg(F.min("doc_id").alias("doc_id")), config
        ).write.parquet(temp_dir)
        shingle_sets = (
            spark.read.schema(SHINGLE_SET_SCHEMA)
            .parquet(temp_dir)
            .where(isnotnull("matches"))
        )
        singleton_roots = shingle_sets.select("node", col("node").alias("other"))
        return checkpoint(
            _verify_pairs(
                _generate_candidate_pairs(shingle_sets, singleton_roots, config),
                shingle_sets,
                config,
            ).select("doc_id", "other_id", "jaccard")
        )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicate_groups(docs).select(
        "doc_id", "n_shingles", "component_id"
    )


def _build_ordered_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build ``SHINGLE_SET_SCHEMA`` rows with shingles sorted by corpus-wide document frequency.

    Each block of texts pre-aggregates its shingles and shuffles the partial counts to buckets, using four-byte keys.
    Buckets sum the counts and return levels to each block. Even a hot shingle contributes only one entry per block.

    The numbers of blocks and buckets both grow with the corpus. Above ``fan_out`` buckets, each block instead sends one
    row per bucket range (at most ``fan_out``) to a relay. A relay is an intermediate aggregator that merges the counts
    of several blocks, forwards them to the buckets and routes the responses back.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        "text",
        xxhash64("text").alias("text_hash"),
    )
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    text_sizes = checkpoint(
        texts.groupBy("text_hash", "doc_id")
        .agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
        .groupBy("text_hash")
        .agg(
            F.max(when(col("rows") > 1, col("bytes"))).alias("repeated"),
            F.sum("bytes").alias("bytes"),
        )
    )
    text_bytes, max_duplicate_bytes = (
        total or 0
        for total in text_sizes.agg(F.sum("bytes"), F.max("repeated")).first()
    )
    block_count = text_bytes // config.block_bytes + 1
    bucket_count = block_count // 3 + 1

    # Exact duplicates hash to the same block and become one node. If they would exceed a quarter of a block, salt them
    # by id, and also by duplicate index if rows sharing both text and id exceed that limit.
    salt_cols = ["doc_id"]
    if 4 * max_duplicate_bytes > config.block_bytes:
        texts = with_duplicate_index(texts, block_count)
        salt_cols = ["doc_id", "copy"]
    parts = ceil(4 * col("bytes") / config.block_bytes)
    skewed_texts = text_sizes.where(parts > 1).select("text_hash", parts.alias("parts"))
    block_id = pmod(
        xxhash64("text_hash", pmod(xxhash64(*salt_cols), "parts")), lit(block_count)
    )
    blocks = join_lookup(
        texts, skewed_texts, "text_hash", compute_salt(*salt_cols)
    ).select(
        block_id.alias("block"),
        "doc_id",
        "text_hash",
        coalesce("text", lit("")).alias("text"),
    )

    per_part = -(-bucket_count // config.fan_out)
    parts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, config, bucket_count),
        PARTIAL_COUNTS_SCHEMA,
    )
    if per_part == 1:
        levels = parts.groupBy("bucket").applyInArrow(
            _compute_bucket_levels, LEVEL_RESPONSE_SCHEMA
        )
    else:
        relays = parts.withColumn(
            "relay", col("bucket") * per_part + col("sender") % per_part
        ).groupBy("relay")
        responses = relays.applyInArrow(_relay_counts, PARTIAL_COUNTS_SCHEMA).groupBy(
            "bucket"
        )
        responses = responses.applyInArrow(
            _compute_bucket_levels, LEVEL_RESPONSE_SCHEMA
        ).withColumnRenamed("sender", "asker")
        levels = relays.cogroup(responses.groupBy("asker")).applyInArrow(
            _relay_responses, LEVEL_RESPONSE_SCHEMA
        )
    schema = ddl_to_arrow_schema(SHINGLE_SET_SCHEMA)
    return (
        blocks.groupBy("block")
        .cogroup(levels.groupBy("sender"))
        .applyInArrow(
            lambda block, answers: _order_block_shingles(
                block, answers, config, bucket_count, schema
            ),
            SHINGLE_SET_SCHEMA,
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text."""
    words = split_words(texts, WHITE_SPACE, fold_case=True)
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.insert(
        hashes[encoded.indices.to_numpy()], np.repeat(words.first[1:], width), 0
    )
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> 29

    shingle_sets = []
    for text_index, (first_word, word_count) in enumerate(
        zip(words.first.tolist(), np.diff(words.first).tolist())
    ):
        start = first_word + text_index * width
        sorted_hashes = np.sort(
            shingles[start : start + max(word_count - width + 1, min(word_count, 1))]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def _compute_counter_keys(
    shingle_sets: list[np.ndarray], bucket_count: int
) -> np.ndarray:
    """Return each shingle's counter key: its bucket followed by 32 hash bits. Collisions only affect performance."""
    shingles = np.concatenate(shingle_sets)
    buckets = (shingles >> 32) * np.uint64(bucket_count) >> 32
    return (buckets << 32) | (shingles & 0xFFFFFFFF)


def _count_block_shingles(
    block: pa.Table, config: SimilarityConfig, bucket_count: int
) -> pa.Table:
    """Count the block's distinct texts per counter key, returning at most ``fan_out`` rows of partial counts."""
    shingle_sets = _hash_shingles(block["text"].unique(), config.shingle_words)
    keys, counts = np.unique(
        _compute_counter_keys(shingle_sets, bucket_count), return_counts=True
    )
    return _partition_counts(
        block["block"][0], keys, counts, -(-bucket_count // config.fan_out)
    )


def _partition_counts(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, per_part: int
) -> pa.Table:
    """Pack sorted keys and counts into one row per ``per_part`` buckets. Single-bucket rows omit the key's bucket bits."""
    buckets = (keys >> 32).astype(np.int64) // per_part
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    columns = {
        "counters": keys.astype("u4" if per_part == 1 else "u8"),
        "counts": counts.astype("u4"),
    }
    packed = {
        name: pa.array(
            [part.tobytes() for part in np.split(values, bucket_starts)[1:]],
            pa.binary(),
        )
        for name, values in columns.items()
    }
    return pa.table(
        {
            "sender": pa.repeat(sender, len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            **packed,
        }
    )


def _merge_partial_counts(
    parts: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct counter keys, their total counts, and the index of each input entry's key."""
    keys, key_indices = np.unique(
        np.frombuffer(b"".join(parts["counters"].to_pylist()), dtype),
        return_inverse=True,
    )
    return (
        keys,
        np.bincount(
            key_indices, np.frombuffer(b"".join(parts["counts"].to_pylist()), np.uint32)
        ),
        key_indices,
    )


def _build_level_responses(parts: pa.Table, levels: np.ndarray) -> pa.Table:
    end_offsets = np.cumsum(pc.binary_length(parts["counts"]).to_numpy() // 4)
    responses = pa.array(
        [part.tobytes() for part in np.split(levels, end_offsets[:-1])], pa.binary()
    )
    return parts.select(["sender", "bucket"]).append_column("levels", responses)


def _decode_level_responses(answers: pa.Table) -> np.ndarray:
    """Decode a sender's responses into frequency levels, in counter key order."""
    return np.frombuffer(
        b"".join(answers.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )


def _compute_bucket_levels(parts: pa.Table) -> pa.Table:
    """Return the frequency level of each sender's counter keys. Level 0 means the key occurs in only one text."""
    _, totals, key_indices = _merge_partial_counts(parts, np.uint32)
    return _build_level_responses(
        parts, np.ceil(2 * np.log2(totals)).astype(np.uint8)[key_indices]
    )


def _relay_counts(parts: pa.Table) -> pa.Table:
    keys, totals, _ = _merge_partial_counts(parts, np.uint64)
    return _partition_counts(parts["relay"][0], keys, totals, per_part=1)


def _relay_responses(parts: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_level_responses(
        parts,
        _decode_level_responses(answers)[_merge_partial_counts(parts, np.uint64)[2]],
    )


def _order_block_shingles(
    block: pa.Table,
    answers: pa.Table,
    config: SimilarityConfig,
    bucket_count: int,
    schema: pa.Schema,
) -> pa.Table:
    """Build the block's ``SHINGLE_SET_SCHEMA`` rows from the frequency levels returned by the buckets."""
    encoded = block["text"].combine_chunks().dictionary_encode()
    text_indices = encoded.indices.to_numpy().astype(np.int64)
    shingle_sets = _hash_shingles(encoded.dictionary, config.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    keys, key_indices = np.unique(
        _compute_counter_keys(shingle_sets, bucket_count), return_inverse=True
    )
    key_levels = _decode_level_responses(answers)
    if len(key_levels) != len(keys):
        raise RuntimeError("the documents changed between two reads")

    unique, matches, shared = ([None] * len(block) for _ in range(3))
    _, first_rows = np.unique(text_indices, return_index=True)
    for row, shingles, levels in zip(
        first_rows, shingle_sets, np.split(key_levels[key_indices], np.cumsum(sizes))
    ):
        shared_count = np.count_nonzero(levels)
        min_overlap = -(-config.percent * len(shingles) // 100)
        if shared_count >= min_overlap > 0:
            order = np.argsort(levels, kind="stable")[-shared_count:]
            unique[row], shared[row] = len(shingles) - shared_count, shingles[
                order
            ].view(np.int64)
            matches[row] = choose_required_matches(
                levels[order], min_overlap, config.max_matches
            )

    nodes = (block["block"][0].as_py() << 32) + text_indices
    columns = [
        block["doc_id"],
        block["text_hash"],
        nodes,
        sizes[text_indices],
        unique,
        matches,
        shared,
    ]
    return pa.table(columns, schema=schema)


def choose_required_matches(
    levels: np.ndarray, min_overlap: int, max_matches: int
) -> int:
    """Choose the lowest-cost required prefix overlap, given the ascending levels of a text's shared shingles.

    Each extra match extends the prefix by one shingle, whose posting list must be read. Shingles at the same level
    usually come from one passage and occur in the same texts, which are assumed to remain candidates while the prefix
    contains enough of those shingles. Verifying a candidate costs a few lookups, plus a term that grows with set size.
    """
    costs = []
    for matches in range(1, min(max_matches, min_overlap) + 1):
        level_counts = np.bincount(
            levels[: len(levels) - min_overlap + matches],
            minlength=len(OTHER_DOCS_BY_LEVEL),
        )
        candidate_count = OTHER_DOCS_BY_LEVEL[level_counts >= matches].sum()
        costs.append(
            level_counts @ OTHER_DOCS_BY_LEVEL + candidate_count * (4 + len(levels) / 4)
        )
    return 1 + int(np.argmin(costs))


def _find_likely_pairs(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each node with at most one other: the most frequent representative of its prefix shingles.

    A shingle's representative is the node where it sorts earliest. Among near duplicates, that is the least edited one.
    """
    prefix_length = F.size("shared") - ceil(config.percent * col("size") / 100) + 1
    prefixes = shingle_sets.select(
        "node",
        "unique",
        posexplode(F.slice("shared", 1, prefix_length)).alias("place", "shingle"),
    )
    representatives = checkpoint(
        prefixes.groupBy("shingle")
        .agg(
            min_by("node", struct(col("unique") + col("place"), "node")).alias("other"),
            F.count("*").alias("holders"),
        )
        .where(col("holders") > 1)
        .drop("holders")
    )
    return (
        prefixes.join(representatives, "shingle")
        .where(col("node") != col("other"))
        .groupBy("node", "other")
        .count()
        .groupBy("node")
        .agg(max_by("other", struct("count", "other")).alias("other"))
    )


def _generate_candidate_pairs(
    shingle_sets: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return node pairs with different ``roots`` whose prefix overlap meets the larger set's requirement."""
    size = col("size")
    other_size = col("other_size")
    matches = col("matches")
    shared_count = size - col("unique")
    probe_slack = shared_count - ceil(config.percent * size / 100)
    prefixes = checkpoint(
        shingle_sets.select(
            "node",
            "size",
            "unique",
            "matches",
            F.slice("shared", 1, probe_slack + config.max_matches).alias("prefix"),
        )
        .join(roots, "node", "left")
        .withColumn("group", coalesce("other", "node"))
        .drop("other")
    )

    # ``left`` is the number of shingles remaining in the set, including the current one.
    probes = prefixes.select(
        "*",
        posexplode(F.slice("prefix", 1, probe_slack + matches)).alias(
            "place", "shingle"
        ),
    ).select(
        "shingle",
        "node",
        "group",
        "size",
        "unique",
        "matches",
        (shared_count - col("place")).alias("left"),
    )
    # The smaller set in a pair tolerates fewer mismatches, so index a shorter prefix.
    index_slack = shared_count - config.overlap_needed(size, size)
    inverted_index = (
        prefixes.where(index_slack >= 0)
        .select(
            "*",
            posexplode(F.slice("prefix", 1, index_slack + config.max_matches)).alias(
                "place", "shingle"
            ),
        )
        .select(
            "shingle",
            col("node").alias("other"),
            col("group").alias("other_group"),
            size.alias("other_size"),
            shared_count.alias("other_shared"),
            (shared_count - col("place")).alias("other_left"),
        )
    )
    # Join probes to one summary row per shingle, group and size first, to prune most postings without reading them.
    summary_keys = ["shingle", "other_group", "other_size"]
    index_summary = checkpoint(
        inverted_index.groupBy(summary_keys).agg(F.max("other_left").alias("most_left"))
    )

    min_overlap = config.overlap_needed(size, other_size)
    return (
        probes.join(index_summary, "shingle")
        .where(col("group") != col("other_group"))
        .where((other_size <= size) & (min_overlap <= least(other_size, shared_count)))
        .where(least("left", "most_left") + matches > min_overlap)
        .join(inverted_index, summary_keys)
        .where((other_size < size) | (col("other") < col("node")))
        .where(
            (col("other_shared") >= min_overlap)
            & (col("other_left") + matches > min_overlap)
        )
        .groupBy("node", "other", "matches")
        .count()
        .where(col("count") >= matches)
        .select("node", "other")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. Unique shingles cannot overlap, so only shared ones are compared."""
    node_sets = shingle_sets.select("node", "doc_id", "size", "shared")
    overlap = F.size(array_intersect("shared", "other_shared"))
    return (
        pairs.join(node_sets, "node")
        .join(
            node_sets.toDF("other", "other_id", "other_size", "other_shared"), "other"
        )
        .where(overlap >= config.overlap_needed(col("size"), col("other_size")))
        .withColumn("jaccard", overlap / (col("size") + col("other_size") - overlap))
        .select("node", "other", "doc_id", "other_id", "jaccard")
    )


def connected_components(input_edges: DataFrame, temp_dir: str) -> DataFrame:
    """Given (``node``, ``other``) edges, return one edge from each non-root node to the smallest in its component.

    Alternates large-star and small-star steps until the edges form stars (Kiveris et al. 2014). The iteration count is
    logarithmic in component size, and no step collects a node's adjacency list.

    Each iteration writes its edges under ``temp_dir``, which must be a new path. A checkpoint would propagate Spark's
    size estimate, which every join squares, until query planning took longer than the iterations themselves.
    """
    spark = input_edges.sparkSession
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    for iteration in count():
        edges.write.parquet(f"{temp_dir}/{iteration}")
        edges = spark.read.schema("node bigint, other bigint").parquet(
            f"{temp_dir}/{iteration}"
        )
        task_count = estimate_task_count(spark, edges.count())

        # Check convergence: in a star, a node that points to a smaller node has no other edges.
        unconverged_nodes = (
            edges.select(posexplode(array("node", "other")).alias("side", "end"))
            .groupBy("end")
            .agg(F.min("side").alias("side"), F.count("*").alias("links"))
            .where((col("side") == 0) & (col("links") > 1))
        )
        if unconverged_nodes.coalesce(task_count).isEmpty():
            return edges

        min_neighbours = checkpoint(
            edges.groupBy("node")
            .agg(F.min("other").alias("lowest"))
            .coalesce(task_count)
        )
        large_star_edges = checkpoint(
            edges.join(min_neighbours.toDF("other", "lowest"), "other", "left")
            .select("node", coalesce("lowest", "other").alias("other"))
            .coalesce(task_count)
        )

        min_neighbours = checkpoint(
            large_star_edges.groupBy("node")
            .agg(F.min("other").alias("lowest"))
            .coalesce(task_count)
        )
        edges = (
            large_star_edges.join(min_neighbours, "node")
            .coalesce(task_count)
            .select(explode(array("node", "other")).alias("end"), "lowest")
            .where(col("end") != col("lowest"))
            .toDF("node", "other")
            .distinct()
            .coalesce(task_count)
        )
