import math
import random
from collections import Counter
from dataclasses import asdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from earlywarn.llm import vector_codes
from earlywarn.llm.vector_codes import QuantizerConfig, compress_vectors, describe_codes
from earlywarn.storage import create_small_dataframe
from tests.building import NO_BROADCASTS, configured
from tests.llm import brute_force


def make_embeddings_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    conflicting_columns = dict.fromkeys(
        ["code", "error", "errors", "group", "component", "total"], lit("clash")
    )
    return df.withColumns(conflicting_columns).repartition(3, "vec_id")


def compute_expected_codes(rows, config=QuantizerConfig()):
    codebooks, encoded_rows = brute_force.product_quantize(rows, **asdict(config))
    digest = brute_force.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        )
    )
    error_by_label = Counter()
    for _, label, _, error in encoded_rows:
        error_by_label[label] += error
    return Counter(
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded_rows
    )


@pytest.mark.parametrize(
    ("left_bits", "right_bits", "width"),
    [(12, 12, 8), (29, 29, 8), (55, 3, 16), (25, 25, 999)],
)
def test_matmul_is_exact_beyond_float64_precision(left_bits, right_bits, width):
    rng = np.random.default_rng(width)
    left = rng.integers(-(2**left_bits), 2**left_bits, (2, 9, width))
    right = rng.integers(-(2**right_bits), 2**right_bits, (2, width, 5))
    left[0, 0], right[0, :, 0] = 2**left_bits - 1, 1 - 2**right_bits
    assert (
        vector_codes.exact_matmul(left, right).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_selects_first_nearest_centroid_when_float64_distances_tie():
    offset = 2**29 - 5
    subvectors = np.array([[[offset, offset]]])
    codebooks = np.array(
        [[[offset + 1, offset + 1], [offset, offset - 1], [offset - 1, offset]]]
    )
    assignments, errors = vector_codes.find_nearest_centroids(subvectors, codebooks)
    assert (assignments.tolist(), errors.tolist()) == ([[1]], [[1]])


@pytest.mark.parametrize(
    ("center", "rule", "session"),
    [
        (0, QuantizerConfig(), {}),
        (100_000, QuantizerConfig(parts=3, entries=5, rounds=2), NO_BROADCASTS),
    ],
)
def test_edge_case_codes_match_brute_force(spark, center, rule, session):
    rng = random.Random(center)
    rows = [
        (
            n,
            [center + rng.randint(-9, 9) / 999 for _ in range(16)],
            rng.choice([1, 2, None]),
        )
        for n in range(90)
    ]
    # The first initial centroids are identical, so one of them gets no assignments.
    rows += [
        (-1, rows[0][1], 1),
        rows[5],
        rows[5],
        (5, rows[6][1], 2),
        (None, rows[7][1], None),
    ]
    rows += [
        (-2, None, 1),
        *(
            (-3, [invalid, *rows[1][1][1:]], 7)
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [(200, rows[8][1][:-1], 3), (201, [], 3)]
    with configured(spark, session):
        result = describe_codes(
            compress_vectors(make_embeddings_df(spark, rows), rule)
        ).collect()
    assert Counter(map(tuple, result)) == compute_expected_codes(rows, rule)


def test_small_input_uses_each_vector_as_a_centroid(spark):
    compressed = compress_vectors(
        make_embeddings_df(spark, [(2, [0.5, -0.0001], 0), (1, [1.0, 2.0], 0)]),
        QuantizerConfig(parts=2),
    )
    assert compressed.codebooks.tolist() == [[[4_096], [2_048]], [[8_192], [-1]]]
    assert sorted(
        describe_codes(compressed).select("vec_id", "code", "error").collect()
    ) == [
        (1, "0000", 0),
        (2, "0101", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_valid_vectors_returns_no_rows(spark, rows):
    compressed = compress_vectors(make_embeddings_df(spark, rows))
    assert (compressed.codebooks.size, describe_codes(compressed).collect()) == (0, [])


def test_rejects_distances_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_embeddings_df(spark, [(1, [-1e30] * 8, 0)]))


def test_embedding_codes_match_brute_force(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    rows = [(row["vec_id"], row["embedding"], row["label"]) for row in embeddings]
    assert Counter(
        map(tuple, vector_codes.embedding_codes(spark, data_dir).collect())
    ) == compute_expected_codes(rows)
