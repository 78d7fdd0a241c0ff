"""Tests for training data selection: quality filtering and weighted source mixing."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from earlywarn.llm import mixing, quality
from earlywarn.scaling import compute_salt
from earlywarn.storage import create_small_dataframe
from tests.building import NO_BROADCASTS, configured
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_prose

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def judged(spark):
    """Return input rows and quality results for clean and corrupted texts from sources with different styles."""
    rng = random.Random(0)
    rows = [
        (doc_id, generate_prose(doc_id, 30 + 5 * doc_id), "en", "web")
        for doc_id in range(60)
    ]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
    ]
    corruptions.append(
        lambda text: " ".join(word for word in text.split()[:30] for _ in range(5))
    )
    rows += [
        (doc_id, corruptions[doc_id % 4](generate_prose(doc_id, 150)), "en", "web")
        for doc_id in range(100, 136)
    ]
    rows += [
        (doc_id, generate_prose(doc_id, 150).upper(), "en", None)
        for doc_id in range(200, 222)
    ]
    rows += [
        (doc_id, generate_prose(doc_id, 150), "en", "books")
        for doc_id in range(230, 290)
    ]
    rows += [
        (300, generate_prose(300, 150), "en", "tiny"),
        (301, generate_prose(301, 150).upper(), "en", "tiny"),
    ]
    rows += [(302, generate_prose(302, 150).upper(), None, "web")]
    fragments = ["a ", "b ", "a\n", "<\n", " \n"]
    rows += [
        (doc_id, "".join(rng.choices(fragments, k=doc_id - 395)), "xx", "web")
        for doc_id in range(400, 600, 4)
    ]
    rows += [
        (600, "a " * 8, "xx", "web"),
        (601, "a " * 9, "xx", "web"),
        *EDGE_CASE_DOCS,
    ]
    return rows, quality.evaluate_quality(documents(spark, rows)).collect()


def test_base_statistics_match_brute_force(judged):
    rows, result = judged
    expected = Counter(
        (doc_id, *brute_force.compute_base_statistics(text))
        for doc_id, text, *_ in rows
    )
    assert (
        Counter((row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in result)
        == expected
    )
    assert not any(row.kept for row in result if row.base_failed)


def test_rejects_outliers_when_a_third_of_population_is_corrupted(judged):
    kept_ids = {row.doc_id for row in judged[1] if row.kept}
    assert kept_ids >= {*range(60), 907}
    assert not kept_ids & set(range(100, 136))


def test_small_population_uses_broader_population_estimates(judged):
    rows_by_id = {row.doc_id: row for row in judged[1]}
    assert all(rows_by_id[doc_id].kept for doc_id in range(200, 222))
    assert (rows_by_id[300].kept, rows_by_id[301].kept, rows_by_id[302].kept) == (
        True,
        False,
        False,
    )
    assert all(
        row.distance >= 0 and row.converged for row in judged[1] if not row.base_failed
    )


def test_rejects_multivariate_outlier_with_typical_marginals(spark):
    def generate_sentences(seed, capitalize_every, period_every):
        words = generate_prose(seed, 600).lower().replace(".", "").split()
        cased_words = [
            word.capitalize() if pos % capitalize_every == 0 else word
            for pos, word in enumerate(words)
        ]
        return " ".join(
            word + "." * (pos % period_every == 0)
            for pos, word in enumerate(cased_words, 1)
        )

    rows = [
        (doc_id, generate_sentences(doc_id, 8 + doc_id % 12, 8 + doc_id % 12))
        for doc_id in range(300)
    ]
    result = quality.evaluate_quality(
        documents(spark, [*rows, (300, generate_sentences(300, 9, 18))])
    ).collect()
    assert [row.doc_id for row in result if not row.kept] == [300]


def compute_robust_estimates(spark, vectors, **rule_kwargs):
    schema = "population string, vector array<double>, weight double"
    min_stddevs = [0.0] * vectors.shape[1]
    vectors_df = create_small_dataframe(
        spark, [("p", vector, 1.0) for vector in vectors], schema
    )
    return quality.fit_robust_estimates(
        vectors_df,
        compute_salt("vector"),
        min_stddevs,
        quality.QualityRule(**rule_kwargs),
    ).first()


def test_robust_estimates_recover_gaussian_parameters_despite_outliers(spark):
    rng = np.random.default_rng(0)
    n_features = len(quality.MIN_STDDEV)
    mixing_matrix = np.eye(n_features) + np.triu(
        np.full((n_features, n_features), 0.5), 1
    )
    vectors = np.vstack(
        [
            rng.normal(size=(9_000, n_features)) @ mixing_matrix + 5,
            rng.normal(30, 1, size=(500, n_features)),
        ]
    )
    with configured(spark, NO_BROADCASTS):
        estimates = compute_robust_estimates(spark, vectors)
    np.testing.assert_allclose(estimates.center, 5, atol=0.05)
    np.testing.assert_allclose(
        estimates.covariance, mixing_matrix.T @ mixing_matrix, atol=0.12
    )


def test_min_covariance_determinant_support_matches_exhaustive_search(spark, caplog):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [
            rng.normal(size=(7, 2)) @ [[1, 0.9], [0, 0.1]],
            rng.uniform(-6, 6, size=(7, 2)),
        ]
    )
    best_subset = min(
        map(list, combinations(range(14), 7)),
        key=lambda subset: np.linalg.det(np.cov(vectors[subset].T)),
    )
    estimates = compute_robust_estimates(spark, vectors, tolerance=1e-9)
    assert estimates.converged and estimates.raw_center == pytest.approx(
        vectors[best_subset].mean(axis=0)
    )
    assert (
        not compute_robust_estimates(spark, vectors, max_steps=1).converged
        and "not converged" in caplog.text
    )


def test_ties_at_support_boundary_get_fractional_weights(spark):
    # The support holds the five zeros plus one unit of weight, split among the four tied points at -1 and 1.
    estimates = compute_robust_estimates(
        spark, np.array([0.0] * 5 + [-1, 1] * 2 + [-30, 10, 20])[:, None]
    )
    assert estimates.raw_center == [0] and estimates.center == [0]


def test_quality_verdicts_agree_with_labels(spark, data_dir, given_docs):
    rows_by_id = {
        row.doc_id: row for row in quality.quality_verdicts(spark, data_dir).collect()
    }
    assert all(
        rows_by_id[doc_id][1:7] == brute_force.compute_base_statistics(text)
        for doc_id, text in given_docs
    )
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        if not rows_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(rows_by_id[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.98
    assert np.mean(kept_by_label[0]) < 0.1


def make_skewed_sources():
    """Build rows with about half in one hot source. Other sources are small, empty, null or have non-BMP names."""
    sources = ["hot", "hot", "hot", "hot", "a", "Z", "～", "\U0001f600", None]
    rows = [
        (doc_id, generate_prose(doc_id, 5 + doc_id % 170), "en", sources[doc_id % 9])
        for doc_id in range(600)
    ]
    return [
        *rows,
        (700, " ", "en", "blank"),
        *((*row, "en", "web") for row in EDGE_CASE_DOCS),
    ]


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = documents(spark, make_skewed_sources())
    return mixing.mix_sources(
        docs_df,
        mixing.rotating_weights(5, 2, 1),
        block_words=BLOCK_WORDS,
        shard_blocks=500,
    )


def test_sources_reach_their_capped_targets(mix):
    rows = make_skewed_sources()
    result = mix.documents.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    expected_sizes = [
        (doc_id, source, len(brute_force.split_on_whitespace(text)))
        for doc_id, text, _, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in result) == Counter(
        expected_sizes
    )
    for row in result:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.compute_mix_targets(source_sizes)
    for row in result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.size * (sampled_sizes[row.source] >= source_sizes[row.source])
            <= row.taken
            <= 2 * row.size
        )
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_quotas_follow_sainte_lague_apportionment(mix):
    sources = mix.documents.select("source", "target").distinct().collect()
    priorities = [
        (-target / (2 * block + 1), source is None, source)
        for source, target in sources
        for block in range(-(-round(target) // BLOCK_WORDS))
    ]
    expected = Counter(
        (rank // 500, source) for rank, (*_, source) in enumerate(sorted(priorities))
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected


def test_blocks_match_quotas_with_at_most_one_partial_block_per_source(mix):
    blocks = (
        mix.pieces.groupBy("shard", "source", "block")
        .agg(F.sum("n_words").alias("words"))
        .collect()
    )
    assert Counter((row.shard, row.source) for row in blocks) == {
        row[:2]: row.blocks for row in mix.quotas.collect()
    }
    assert (
        max(
            Counter(row.source for row in blocks if row.words != BLOCK_WORDS).values(),
            default=0,
        )
        <= 1
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    docs_df = documents(spark, make_skewed_sources()[::-1]).repartition(5)
    weights = mixing.rotating_weights(5, 2, 1)
    same_seed_rows, other_seed_rows = (
        Counter(mixing.mix_sources(docs_df, weights, seed=seed).documents.collect())
        for seed in (0, 1)
    )
    assert same_seed_rows == Counter(mix.documents.collect()) != other_seed_rows


def test_sources_with_null_weight_are_not_sampled(spark):
    docs_df = documents(
        spark,
        [(1, "a b c", "en", "in"), (2, "d e f", "en", "out"), (3, None, "en", None)],
    )
    result_df = mixing.mix_sources(docs_df, when(col("source") == "in", 1)).documents
    assert sorted(result_df.select("doc_id", "target", "taken").collect()) == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_targets_under_half_a_block_still_get_a_quota(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 1_000), "en", "large") for doc_id in range(100)
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (100, "a b c", "en", "rare"),
            (101, generate_prose(101, 500), "en", "light"),
        ],
    )
    weight = when(col("source") == "light", 0.00005).otherwise(1)
    mix = mixing.mix_sources(docs_df, weight, block_words=50, shard_blocks=1_000)
    sampled_sizes = dict(mix.documents.groupBy("source").sum("taken").collect())
    assert sampled_sizes == {"large": 150_741, "rare": 6, "light": 8}
    assert sorted(mix.quotas.collect())[-3:] == [
        (3, "large", 15),
        (3, "light", 1),
        (3, "rare", 1),
    ]


def test_source_mix_matches_brute_force_targets(spark, data_dir):
    result = (
        mixing.source_mix(spark, data_dir)
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    targets = brute_force.compute_mix_targets(
        {row.source: row.source_size for row in result}
    )
    assert {row.source: row.target for row in result} == pytest.approx(targets)
    assert {row.source: row[-1] for row in result} == pytest.approx(targets, rel=0.005)
