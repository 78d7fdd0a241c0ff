"""Detect license notices with an exact set containment join between templates and text blocks.

Templates and blocks are token sets, where a token is a word bigram. Blocks are sliding windows twice the length of the
longest template with 50% overlap, so every notice fits entirely within one block regardless of line breaks.

Tokens are sorted by ascending corpus frequency. To meet the containment threshold, a block must contain one of the
template's first few tokens (prefix filter), have enough tokens (length filter), and have enough remaining from the
first shared token onward (positional filter). Only these candidate pairs are verified, with no false negatives.

Related licenses share most of their wording. If one match covers all tokens of another, the more specific is preferred.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from earlywarn.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES, Template
from earlywarn.llm.words import NOT_ALPHANUMERIC, split_words, text_slices
from earlywarn.storage import ddl_to_arrow_schema, checkpoint, create_small_dataframe

# Templates are broadcast, so cap their total word count. The limit fits the full texts of hundreds of licenses.
MAX_TEMPLATE_WORDS = 1_000_000

SCAN_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, hits array<struct<place: int, token: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_NAMES + LICENSE_NOTICES,
    percent: int = 80,
) -> DataFrame:
    """Find the blocks of ``docs`` (``doc_id``, ``text``) that contain at least ``percent`` of a template's tokens.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each template must have at
    least two words.

    Returns one row per input row: ``doc_id``, ``n_words`` and the sorted ``matches``. Each match has the word offset of
    its ``block``, its ``template`` index, its ``label`` and its ``containment``. ``verbatim`` lists the word offsets of
    exact occurrences of the template; each occurrence is reported under only one block. A match is ``specific`` unless
    another match in an overlapping block covers all of its tokens and has more matched tokens or higher containment.

    Null texts have no words or matches, and very long texts are scanned in full. Each row is matched on its own text,
    even if its id is null or duplicated. Empty input returns no rows.
    """
    spark = docs.sparkSession
    template_texts = pa.array([template.text for template in templates], pa.string())
    template_words = split_words(template_texts, NOT_ALPHANUMERIC, fold_case=True)
    lengths = np.diff(template_words.first)
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    if not 0 < len(template_words.values) <= MAX_TEMPLATE_WORDS or lengths.min() < 2:
        raise ValueError(
            f"templates need two words each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    encoded = template_words.values.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    sequences = [
        ids[:-1] << 32 | ids[1:]
        for ids in np.split(word_ids, template_words.first[1:-1])
    ]
    template_bigrams = np.unique(np.concatenate(sequences))
    stride = int(lengths.max())
    schema = ddl_to_arrow_schema(SCAN_SCHEMA)

    def find_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the positions of template tokens in each document. Other tokens cannot contribute to containment."""
        for batch in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            doc_words = split_words(batch["text"], NOT_ALPHANUMERIC, fold_case=True)
            doc_word_ids = (
                pc.index_in(doc_words.values, vocabulary)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            positions = np.flatnonzero(
                (doc_word_ids[:-1] >= 0) & (doc_word_ids[1:] >= 0)
            )
            row_indices = np.searchsorted(doc_words.first, positions, "right") - 1
            bigrams = doc_word_ids[positions] << 32 | doc_word_ids[positions + 1]
            token_ids = np.searchsorted(template_bigrams, bigrams, "right") - 1
            is_hit = (template_bigrams[token_ids] == bigrams) & (
                positions + 1 < doc_words.first[row_indices + 1]
            )
            positions -= doc_words.first[row_indices]
            hits = pa.ListArray.from_arrays(
                np.searchsorted(row_indices[is_hit], np.arange(len(batch) + 1)).astype(
                    np.int32
                ),
                pa.StructArray.from_arrays(
                    [positions[is_hit], token_ids[is_hit]], ["place", "token"]
                ),
            )
            yield pa.record_batch(
                [batch["key"], np.diff(doc_words.first), hits], schema=schema
            )

    key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    scanned = checkpoint(
        docs.select(key.alias("key"), "text").mapInArrow(find_tokens, SCAN_SCHEMA)
    )
    hits = scanned.select("key", inline("hits"))

    # Safe to collect to the driver: at most one row per template token.
    token_counts = hits.groupBy("token").count().toArrow()
    frequency = np.bincount(
        token_counts["token"].to_numpy(),
        token_counts["count"].to_numpy(),
        len(template_bigrams),
    )
    token_ranks = np.argsort(np.argsort(frequency, kind="stable"))
    rank_lookup = create_small_dataframe(
        spark, enumerate(token_ranks.tolist()), "token int, rank int"
    )

    set_rows, prefix_rows = [], []
    for template_id, (template, sequence) in enumerate(zip(templates, sequences)):
        rank_sequence = token_ranks[
            np.searchsorted(template_bigrams, sequence)
        ].tolist()
        sorted_ranks = sorted(set(rank_sequence))
        min_overlap = -(-percent * len(sorted_ranks) // 100)
        set_rows.append((template_id, template.label, sorted_ranks, rank_sequence))
        prefix_rows += [
            (rank, template_id, min_overlap)
            for rank in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]
    template_sets = create_small_dataframe(
        spark,
        set_rows,
        "template int, label string, members array<int>, sequence array<int>",
    )
    prefixes = create_small_dataframe(
        spark, prefix_rows, "rank int, template int, needed int"
    )

    block_start = col("place") - col("place") % stride
    blocks = (
        hits.join(broadcast(rank_lookup), "token")
        .withColumn("block", explode(array(block_start, block_start - stride)))
        .where(col("block") >= 0)
        .groupBy("key", "block")
        .agg(sort_array(collect_set(struct("place", "rank"))).alias("hits"))
        .withColumn("held", sort_array(array_distinct("hits.rank")))
    )

    def is_verbatim_start(position: Column, hit_index: Column) -> Column:
        n_tokens = size("sequence")
        is_contiguous = (
            get("hits", hit_index + n_tokens - 1)["place"] == position + n_tokens - 1
        )
        is_equal = F.slice("hits.rank", hit_index + 1, n_tokens) == col("sequence")
        return (position < col("block") + stride) & is_contiguous & is_equal

    def is_more_specific(other: Column) -> Column:
        is_covered = size(array_except("common", other["common"])) == 0
        has_more_tokens = size(other["common"]) > size("common")
        return is_covered & (
            has_more_tokens | (other["containment"] > col("containment"))
        )

    overlap_window = (
        Window.partitionBy("key").orderBy("block").rangeBetween(-stride, stride)
    )
    is_specific = (~exists("rivals", is_more_specific)).alias("specific")
    match = struct("block", "template", "label", "containment", "verbatim", is_specific)
    verbatim = F.filter("hits.place", is_verbatim_start).alias("verbatim")
    matches = (
        blocks.select("*", posexplode("held").alias("position", "rank"))
        .join(broadcast(prefixes), "rank")
        .where(size("held") >= col("needed"))
        .where(size("held") - col("position") >= col("needed"))
        .join(broadcast(template_sets), "template")
        .withColumn("common", array_intersect("held", "members"))
        # A (block, template) pair can join on several tokens. Deduplicate by keeping only the first shared token.
        .where((size("common") >= col("needed")) & (array_min("common") == col("rank")))
        .withColumn("containment", size("common") / size("members"))
        .select("key", "block", "template", "label", "containment", "common", verbatim)
        .withColumn(
            "rivals", collect_list(struct("common", "containment")).over(overlap_window)
        )
        .groupBy("key")
        .agg(collect_list(match).alias("matches"))
    )
    return scanned.join(matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce(sort_array("matches"), array()).alias("matches"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document cites a common license by name, all detected licenses, and the maximum containment."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    citations = F.filter(
        "matches",
        lambda match: (match.template < len(LICENSE_NAMES))
        & (size(match.verbatim) > 0),
    )
    positions = flatten(citations["verbatim"])
    specific_matches = F.filter("matches", lambda match: match.specific)
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).cast("long").alias("first_word"),
        array_max(positions).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(citations["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(citations["label"], specific_matches["label"])), ","
        ).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )
