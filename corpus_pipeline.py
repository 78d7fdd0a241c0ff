"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. ``run`` materializes each
stage's output as Parquet and reads it back for the next, so losing an executor recomputes at most the current stage.
All stages except the last preserve their input columns. All process very long texts without truncation and return an
empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    sign,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earlywarn.llm.decontamination import decontaminate
from earlywarn.llm.mixing import (
    mix_sources,
    rotating_weights,
    target_words,
    with_interleave_order,
)
from earlywarn.llm.near_duplicates import find_near_duplicate_groups
from earlywarn.llm.quality import evaluate_quality
from earlywarn.llm.token_store import store_and_check
from earlywarn.storage import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    The join key includes the text hash as well as the id, so ids may be null or duplicated.
    """
    quality_results = evaluate_quality(docs)
    rejected = quality_results.where(~col("kept")).select(
        struct("doc_id", "lang", "source", "text_hash").alias("key")
    )
    join_key = struct("doc_id", "lang", "source", xxhash64("text").alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed_docs.join(rejected, "key", "left_anti").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Among rows with the same id and text, the first in sort order is kept. Null texts and texts without words are
    otherwise all retained.
    """
    duplicate_groups = find_near_duplicate_groups(docs)
    canonical_keys = duplicate_groups.where(col("is_first")).select(
        struct("doc_id", "text_hash").alias("key")
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    return (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .join(canonical_keys, "key", "left_semi")
        .groupBy("key")
        .agg(min_by("row", col("row").dropFields("text").cast("string")).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that overlaps a benchmark item, since the answer may appear near the matching text.

    Null and empty texts never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    checked_docs = decontaminate(
        docs.select("text", struct("*").alias("row")), benchmark, max_coverage=0.0
    )
    return checked_docs.where(~col("leak.rejected")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero, one or two copies of each with its original id.

    Each source's word budget ends partway through one document. Its fractional copy count is rounded to the nearest
    integer, or rounded up if it is the source's only contribution. Null texts and texts without words are dropped. Rows
    with the same id, source and text are all emitted as copies of the first in sort order.
    """
    mix = mix_sources(docs, rotating_weights(5, 2, 1), budget_share=1.5, max_epochs=2)
    fraction = try_divide("taken", "size")
    rounded_copies = greatest(
        F.round(fraction), when(col("taken") == target_words(), sign(fraction))
    )
    copy_counts = (
        mix.documents.groupBy(struct("doc_id", "source", "text_hash").alias("key"))
        .agg(F.sum(rounded_copies).cast("int").alias("copies"))
        .where(col("copies") > 0)
    )
    join_key = struct("doc_id", "source", xxhash64("text").alias("text_hash"))
    return (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .join(copy_counts, "key")
        .groupBy("key")
        .agg(
            min_by("row", col("row").dropFields("text").cast("string")).alias("row"),
            F.max("copies").alias("n"),
        )
        .withColumn("copy", explode(sequence(lit(1), "n")))
        .select("row.*")
    )


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token ids of every row, including duplicates, and return each row's location, length and checksum.

    Rows are written in interleaved order, so every shard matches the source weights and no copies are adjacent. The
    store is written to ``path``, which defaults to a new directory under ``spark.checkpoint.dir``. Null text is treated
    as empty.
    """
    return store_and_check(
        with_interleave_order(docs),
        path or new_scratch_path(spark, "token-store"),
        order_by="turn",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output table and the ``token_store`` are written to ``output_dir``, which defaults to a new directory
    under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        options = (
            {"path": f"{output_dir}/token_store"} if stage is store_token_ids else {}
        )
        stage(spark, docs, sf_dir, **options).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a store of token ids."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the table of each stage and the token store"
    )
    paths = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        paths.tables,
        paths.output,
    )
