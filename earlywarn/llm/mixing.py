"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order, once per allowed epoch, and split into blocks.
Block k has priority ``target / (2k + 1)``, and output positions are assigned in descending priority order. Consecutive
positions form a shard, so each shard has integer quotas close to the target proportions, and rounding errors do not
accumulate. Quotas are filled with a source's next blocks, so nothing repeats until the source is exhausted.
Block size is independent of the corpus. Only a source's last block is partial, truncated to meet its target.

All logic uses DataFrame expressions. Offsets and positions are two-level cumulative sums, within small buckets and
across buckets, so no task sorts an entire source.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sign,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from earlywarn.llm.words import WORD_PATTERN
from earlywarn.storage import checkpoint


class MixResult(NamedTuple):
    """Per-document statistics, shard quotas and shard contents of a mix.

    ``documents`` has one row per input row: ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``source``,
    ``size``, ``source_size``, the source's ``target``, and ``taken`` (words sampled, including repeats). ``quotas``
    gives the number of ``blocks`` per ``shard`` and ``source``. ``pieces`` lists the document spans in each shard and
    ``block``: ``n_words`` words starting at ``first_word``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 512,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> MixResult:
    """Sample ``docs`` (``doc_id``, ``text``, ``source``) to a budget of ``budget_share`` times their word count.

    ``weight`` is evaluated on a table with one row per ``source`` and its ``source_size``. Null or negative weights
    are treated as 0. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. The result is deterministic for the same rows and seed.

    Words are split on ASCII whitespace. Null or blank texts have size 0, very long texts span multiple blocks, and a
    null source is treated as a separate source. Every row counts as a document, regardless of its id. Priority ties
    are broken by source name, nulls last. Empty input returns no rows.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs, block_words and shard_blocks must be positive, and budget_share not negative"
        )

    doc_sizes = checkpoint(_with_word_counts(docs))
    source_stats = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    weighted_sources = source_stats.withColumn(
        "source", col("origin.source")
    ).withColumn("weight", weight.cast("double"))
    targets = checkpoint(_capped_targets(weighted_sources, budget_share, max_epochs))
    row_count, total_words = (
        round(value or 0)
        for value in targets.agg(F.sum("rows"), F.sum("target")).first()
    )

    bucketed_docs = _with_random_buckets(doc_sizes, row_count, seed)
    bucket_offsets = checkpoint(
        _compute_bucket_offsets(bucketed_docs)
        .join(targets.select("origin", "source_size", "target"), "origin")
        .repartition("origin", "cell")
    )

    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    epoch_start = col("epoch") * col("source_size")
    first_block = ceil((epoch_start + col("cell_start")) / block_words)
    last_block = (
        ceil(least(epoch_start + col("cell_end"), target_words()) / block_words) - 1
    )
    candidate_blocks = (
        bucket_offsets.withColumn("epoch", epochs)
        .where(first_block <= last_block)
        .select(
            "origin",
            "target",
            explode(sequence(first_block, last_block)).alias("block"),
        )
    )
    quotas = checkpoint(
        _apportion(candidate_blocks, total_words, block_words, shard_blocks)
    )
    block_range = sequence("first_block", col("first_block") + col("blocks") - 1)
    selected_blocks = quotas.select(
        "shard", "origin", explode(block_range).alias("block")
    )

    start = epoch_start + col("end") - col("size")
    end = epoch_start + col("end")
    piece_start = greatest(start, col("block") * block_words)
    piece_end = least(end, (col("block") + 1) * block_words, target_words())
    spanned_blocks = sequence(
        floor(start / block_words), floor(greatest(start, end - 1) / block_words)
    )
    pieces = (
        _with_document_offsets(bucketed_docs, bucket_offsets)
        .withColumn("epoch", epochs)
        .withColumn("block", explode(spanned_blocks))
        .withColumns(
            {"first_word": piece_start - start, "n_words": piece_end - piece_start}
        )
        .join(selected_blocks, ["origin", "block"], "left")
        .withColumn("source", col("origin.source"))
    )

    is_selected = isnotnull("shard") & (col("n_words") > 0)
    documents = (
        pieces.groupBy(
            "doc_id",
            "text_hash",
            "source",
            "size",
            "source_size",
            "target",
            "cell",
            "place",
        )
        .agg(F.sum(when(is_selected, col("n_words")).otherwise(0)).alias("taken"))
        .drop("cell", "place")
    )
    return MixResult(
        documents,
        quotas.select("shard", "origin.source", "blocks"),
        pieces.where(is_selected).select(
            "shard", "source", "block", "doc_id", "text_hash", "first_word", "n_words"
        ),
    )


def target_words() -> Column:
    """Return the word count to sample from a source: its rounded ``target``, at least 1 if the target is positive."""
    return greatest(F.round("target"), sign("target")).cast("long")


def with_interleave_order(mixed_docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``text`` and the sort key ``turn`` for a mix of whole documents with a ``source`` column.

    ``turn`` is the fraction of the source's words that precede the row's midpoint, so it is inversely proportional to
    block priority. Sorting by it reproduces the mix order for this ``seed``: every contiguous range follows the quotas,
    and copies of a document are one epoch apart. Nulls, duplicates and empty input are handled as in ``mix_sources``.
    """
    join_key = struct("doc_id", "text_hash", "origin").alias("key")
    copy_counts = (
        _with_word_counts(mixed_docs)
        .groupBy("doc_id", "text_hash", "origin", "size")
        .count()
    )
    doc_epochs = checkpoint(
        copy_counts.withColumn("epoch", explode(sequence(lit(0), col("count") - 1)))
    )
    bucketed_docs = _with_random_buckets(
        doc_epochs, doc_epochs.count(), seed
    ).withColumn("cell", struct("epoch", "cell"))
    bucket_offsets = _compute_bucket_offsets(bucketed_docs).withColumn(
        "source_size", F.sum("cell_size").over(Window.partitionBy("origin"))
    )
    sort_key = zeroifnull(try_divide(col("end") - col("size") / 2, "source_size"))
    doc_order = _with_document_offsets(bucketed_docs, bucket_offsets).select(
        join_key, sort_key.alias("turn")
    )
    texts = (
        _with_word_counts(mixed_docs, "text")
        .select(join_key, "text")
        .dropDuplicates(["key"])
    )
    return doc_order.join(texts, "key").select("key.doc_id", "text", "turn")


def rotating_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    position = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[position % len(weights)]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document with round-robin weights 5, 2, 1, a 150% budget and at most two epochs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_sources(docs, rotating_weights(5, 2, 1), budget_share=1.5, max_epochs=2)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _with_word_counts(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    return docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        struct("source").alias("origin"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        *passthrough_cols,
    )


def _with_random_buckets(doc_sizes: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add a seeded hash (``draw``) and its bucket (``cell``). About sqrt(row_count) buckets keep both levels small."""
    bucket_bits = max(1, math.isqrt(row_count).bit_length())
    hashed_docs = doc_sizes.withColumn(
        "draw", xxhash64(lit(seed), "doc_id", "text_hash")
    )
    return hashed_docs.withColumn("cell", shiftright("draw", 64 - bucket_bits))


def _compute_bucket_offsets(bucketed_docs: DataFrame) -> DataFrame:
    """Compute each bucket's start and end word offsets within its source."""
    return (
        bucketed_docs.groupBy("origin", "cell")
        .agg(F.sum("size").alias("cell_size"))
        .withColumn(
            "cell_end",
            F.sum("cell_size").over(Window.partitionBy("origin").orderBy("cell")),
        )
        .withColumn("cell_start", col("cell_end") - col("cell_size"))
    )


def _with_document_offsets(
    bucketed_docs: DataFrame, bucket_offsets: DataFrame
) -> DataFrame:
    """Add each document's row number in its bucket (``place``) and its ``end`` word offset within its source."""
    bucket_window = Window.partitionBy("origin", "cell").orderBy(
        "draw", "doc_id", "text_hash"
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return bucketed_docs.join(bucket_offsets, ["origin", "cell"]).withColumns(
        {
            "place": row_number().over(bucket_window),
            "end": col("cell_start") + F.sum("size").over(running_window),
        }
    )


def _capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a capped ``target`` word count to a table with one row per source, using water-filling.

    Sources reach their caps in order of cap / weight. A source's ``level`` is the remaining budget per unit of weight
    once all preceding sources are capped. It increases while the caps are binding, so its maximum is the final level.
    """
    weight = when(col("weight") > 0, col("weight")).otherwise(0.0)
    cap = max_epochs * col("source_size")
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
    all_rows = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = budget_share * F.sum("source_size").over(all_rows) - coalesce(
        F.sum(cap).over(preceding_rows), lit(0)
    )
    remaining_weight = F.sum(weight).over(all_rows) - coalesce(
        F.sum(weight).over(preceding_rows), lit(0.0)
    )
    level = when(weight > 0, try_divide(remaining_words, remaining_weight))
    final_level = coalesce(F.max("level").over(all_rows), lit(0.0))
    return sources.withColumn("level", level).withColumn(
        "target", least(cap.cast("double"), final_level * weight)
    )


def _apportion(
    candidate_blocks: DataFrame, total_words: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Assign blocks to shards by priority and return the count (``blocks``) and ``first_block`` per shard and source."""
    # ``turn`` is the inverse priority, scaled so that it differs from the block's final position by less than the
    # number of sources. Equal-width bands of it are therefore evenly sized.
    scored_blocks = candidate_blocks.withColumn(
        "turn", (2 * col("block") + 1) * try_divide(lit(total_words / 2), "target")
    )
    scored_blocks = scored_blocks.withColumn(
        "band", floor(col("turn") / (math.sqrt(total_words / block_words) + 1))
    )
    band_offsets = (
        scored_blocks.groupBy("band")
        .count()
        .select(
            "band",
            (F.sum("count").over(Window.orderBy("band")) - col("count")).alias(
                "earlier"
            ),
        )
    )
    band_window = Window.partitionBy("band").orderBy(
        "turn", col("origin.source").asc_nulls_last()
    )
    ranked_blocks = scored_blocks.join(band_offsets, "band").withColumn(
        "place", col("earlier") + row_number().over(band_window) - 1
    )
    by_shard = ranked_blocks.groupBy(
        floor(col("place") / shard_blocks).alias("shard"), "origin"
    )
    return by_shard.agg(count("*").alias("blocks"), F.min("block").alias("first_block"))
