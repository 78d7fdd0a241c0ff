"""Vector compression by product quantisation, using exact integer arithmetic.

Vectors are scaled to integers and split into subvectors. Each subvector is encoded as the index of its nearest centroid
in a k-means codebook (Jégou, Douze and Schmid 2011). Distances are computed by matrix multiplication. BLAS is fast only
in floating point, where rounding could select different centroids on different machines. Integers are therefore split
into *limbs* small enough to keep every dot product below 2^53, and the exact partial products are combined in int64.

Each k-means iteration takes one pass and does not shuffle the vectors. A task emits one partial sum per codebook
component, so its output size depends only on the configuration and the vector dimension.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    exists,
    greatest,
    isnull,
    lit,
    lower,
    size,
    struct,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from earlywarn.scaling import join_lookup, compute_salt
from earlywarn.storage import ddl_to_arrow_schema, checkpoint

CODE_SCHEMA = "vec_id bigint, label bigint, code binary, errors array<bigint>"
SUM_SCHEMA = "component bigint, total bigint, members bigint"

# A double represents integers of up to this many bits exactly.
EXACT_BITS = 53

# Number of vector components a task processes at a time.
SLICE_COMPONENTS = 2**20


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantisation settings.

    Each component x is scaled to ``floor(scale * x)``. There are ``parts`` codebooks of ``entries`` centroids each,
    trained for up to ``rounds`` k-means iterations.
    """

    scale: int = 4_096
    parts: int = 8
    entries: int = 16
    rounds: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.scale, self.parts) < 1
            or not 1 <= self.entries <= 256
            or self.rounds < 0
        ):
            raise ValueError(
                "scale and parts must be positive, entries from 1 to 256, and rounds not negative"
            )


class CompressedVectors(NamedTuple):
    """Trained ``codebooks``, indexed by (subspace, centroid, component), and the encoded vectors in ``codes``.

    ``codes`` has ``vec_id``, ``label``, a ``code`` of one byte per subvector, and the squared ``errors`` per subvector.
    """

    codebooks: np.ndarray
    codes: DataFrame


def compress_vectors(
    vectors: DataFrame, rule: QuantizerConfig = QuantizerConfig()
) -> CompressedVectors:
    """Train codebooks on all ``vectors`` (``vec_id``, ``embedding``, and a pass-through ``label``) and encode them.

    Centroids are initialised from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid (the first on ties) and updates the centroid of each non-empty cluster to the floor of its mean.

    Vectors that are null or contain a null, NaN or infinite component are dropped. The rest are zero-padded to the
    maximum length, rounded up to a multiple of ``rule.parts``. The number of centroids is capped at the number of
    vectors, so empty input gives empty codebooks and no rows. Rows with null or duplicate ids are kept: null ids sort
    last, and ties are broken by embedding. Raises ``ValueError`` if a subvector's squared distance could overflow int64.
    """
    embedding = col("embedding")
    magnitude = zeroifnull(
        greatest(F.abs(array_max(embedding)), F.abs(array_min(embedding)))
    )
    # Spark orders NaN above infinity.
    valid_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("label").cast("long").alias("label"),
        embedding,
    ).where(~exists(embedding, isnull) & (magnitude < math.inf))

    max_dim, max_magnitude = valid_df.agg(
        F.max(size(embedding)), F.max(magnitude)
    ).first()
    subvector_dim = max(math.ceil((max_dim or 0) / rule.parts), 1)
    if rule.scale * (max_magnitude or 0) + 1 >= math.sqrt(2**61 / subvector_dim):
        raise ValueError(
            f"a component of {max_magnitude} is too large for exact distances at a scale of {rule.scale}"
        )

    seed_vectors = (
        valid_df.orderBy(col("vec_id").asc_nulls_last(), embedding)
        .limit(rule.entries)
        .toArrow()
    )
    codebooks = _to_integer_subvectors(
        seed_vectors["embedding"].combine_chunks(), rule, subvector_dim
    )
    for _ in range(rule.rounds if seed_vectors.num_rows else 0):
        codebooks, prev_codebooks = (
            _update_centroids(valid_df, codebooks, rule),
            codebooks,
        )
        if np.array_equal(codebooks, prev_codebooks):
            break
    encode = partial(_encode, ddl_to_arrow_schema(CODE_SCHEMA), codebooks, rule)
    return CompressedVectors(codebooks, valid_df.mapInArrow(encode, CODE_SCHEMA))


def describe_codes(compressed: CompressedVectors) -> DataFrame:
    """Return each vector's hex ``code`` and ``error``, its label's total ``label_error``, and ``codebooks_sha256``.

    Null labels form a single group. An error sum that overflows int64 is null.
    """
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    codes_df = checkpoint(
        compressed.codes.select(
            "vec_id",
            lower(F.hex("code")).alias("code"),
            aggregate("errors", lit(0).cast("long"), try_add).alias("error"),
            struct("label").alias("group"),
        )
    )
    label_error = when(count("error") == count("*"), try_sum("error")).alias(
        "label_error"
    )
    joined_df = join_lookup(
        codes_df,
        codes_df.groupBy("group").agg(label_error),
        "group",
        compute_salt("vec_id"),
    )
    return joined_df.select(
        "vec_id", "code", "error", "label_error", lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the embeddings with 8 codebooks of 16 centroids, and report quantisation error per vector and label."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return describe_codes(
        compress_vectors(
            embeddings, QuantizerConfig(scale=4_096, parts=8, entries=16, rounds=6)
        )
    )


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` exactly for int64 matrices, or batches of them, using float64 multiplication.

    The product of two b-bit limbs is below 2^(2b), so b is the largest limb size that keeps a dot product below 2^53.
    """
    limb_bits = (EXACT_BITS - left.shape[-1].bit_length()) // 2
    right_limbs = _split_into_limbs(right, limb_bits)
    return sum(
        (left_limb @ right_limb).astype(np.int64) << limb_bits * (i + j)
        for i, left_limb in enumerate(_split_into_limbs(left, limb_bits))
        for j, right_limb in enumerate(right_limbs)
    )


def find_nearest_centroids(
    subvectors: np.ndarray, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index (the first on ties) and squared distance for each (subspace, vector)."""
    dot_products = exact_matmul(subvectors, codebooks.transpose(0, 2, 1))
    distances = (
        (subvectors**2).sum(axis=2)[:, :, None]
        - 2 * dot_products
        + (codebooks**2).sum(axis=2)[:, None, :]
    )
    return distances.argmin(axis=2), distances.min(axis=2)


def _split_into_limbs(matrix: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split integers into base ``2 ** limb_bits`` digits, least significant first, each keeping the original sign."""
    sign, magnitude = np.sign(matrix), np.abs(matrix)
    shifts = range(0, int(magnitude.max(initial=1)).bit_length(), limb_bits)
    return [
        (sign * (magnitude >> shift & 2**limb_bits - 1)).astype(np.float64, order="C")
        for shift in shifts
    ]


def _to_integer_subvectors(
    vectors: pa.ListArray, rule: QuantizerConfig, subvector_dim: int
) -> np.ndarray:
    """Scale and zero-pad the vectors into an integer array indexed by (subspace, vector, component)."""
    padded = np.zeros((len(vectors), rule.parts * subvector_dim), np.int64)
    has_value = (
        np.arange(padded.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    padded[has_value] = np.floor(
        rule.scale * vectors.flatten().to_numpy().astype(np.float64)
    )
    return padded.reshape(len(vectors), rule.parts, subvector_dim).transpose(1, 0, 2)


def _slices(
    batches: Iterable[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Slice the batches to bound the memory used by the component and distance arrays."""
    max_rows = SLICE_COMPONENTS // (len(codebooks) * max(codebooks.shape[1:])) + 1
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _update_centroids(
    vectors: DataFrame, codebooks: np.ndarray, rule: QuantizerConfig
) -> np.ndarray:
    """Run one k-means iteration over all vectors and return the updated codebooks."""
    cluster_sums = (
        vectors.select("embedding")
        .mapInArrow(partial(_compute_cluster_sums, codebooks, rule), SUM_SCHEMA)
        .groupBy("component")
        .agg(F.sum(col("total").cast("decimal(38,0)")), F.sum("members"))
    )
    updated = codebooks.flatten()
    for component, total, cluster_size in cluster_sums.collect():
        updated[component] = int(total) // cluster_size
    return updated.reshape(codebooks.shape)


def _compute_cluster_sums(
    codebooks: np.ndarray, rule: QuantizerConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum and count for each component of every non-empty cluster."""
    totals, counts = np.zeros((2, *codebooks.shape), np.int64)
    for batch in _slices(batches, codebooks):
        subvectors = _to_integer_subvectors(
            batch["embedding"], rule, codebooks.shape[2]
        )
        centroid_ids, _ = find_nearest_centroids(subvectors, codebooks)
        one_hot = (
            centroid_ids[:, None, :] == np.arange(codebooks.shape[1])[:, None]
        ).astype(np.int64)
        totals += exact_matmul(one_hot, subvectors)
        counts += one_hot.sum(axis=2, keepdims=True)
    indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "component": indices,
            "total": totals.ravel()[indices],
            "members": counts.ravel()[indices],
        }
    )


def _encode(
    schema: pa.Schema,
    codebooks: np.ndarray,
    rule: QuantizerConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, codebooks):
        centroid_ids, errors = find_nearest_centroids(
            _to_integer_subvectors(batch["embedding"], rule, codebooks.shape[2]),
            codebooks,
        )
        codes = [code.tobytes() for code in centroid_ids.T.astype(np.uint8)]
        error_lists = pa.ListArray.from_arrays(
            np.arange(0, errors.size + 1, rule.parts, np.int32), errors.T.ravel()
        )
        yield pa.record_batch(
            [batch["vec_id"], batch["label"], codes, error_lists], schema=schema
        )
