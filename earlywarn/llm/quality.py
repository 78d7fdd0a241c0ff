"""Reject documents whose text statistics are outliers for their language and source.

Low-quality documents inflate the sample covariance, which masks them as outliers. The minimum covariance determinant
(MCD) estimator instead fits the most concentrated half of a population. It uses concentration steps (C-steps;
Rousseeuw and Van Driessen 1999): compute all Mahalanobis distances, then refit on the closest half. A final
reweighting step refits on all samples within a distance cutoff. Each source estimate is then shrunk toward its
language, and each language toward the corpus, with stronger shrinkage for smaller populations.

All logic is built from DataFrame expressions. Each step pre-aggregates moments into narrow distance bins before the
shuffle, so documents are never sorted and a source of any size reduces to a few hundred rows. All populations are
fitted in the same Spark jobs.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    log2,
    regexp_count,
    regexp_extract_all,
    rint,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from earlywarn.llm.words import WORD_PATTERN
from earlywarn.scaling import (
    is_broadcastable,
    join_lookup,
    join_salted,
    compute_salt,
    estimate_task_count,
)
from earlywarn.storage import checkpoint

logger = logging.getLogger(__name__)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 8

# Minimum standard deviation of each feature (transformed statistic). The first three vary in any text and need no
# floor. The rest are 0 in most clean texts, so without a floor the covariance would be singular and a single symbol
# would make a document an outlier.
MIN_STDDEV = {
    "word_length": 0.0,
    "capitalised": 0.0,
    "marked": 0.0,
    "symbols": 0.02,
    "repeated_lines": 0.1,
    "repeated_words": 0.12,
    "stutters": 0.04,
}

# Features are quantized to multiples of this value, so its square is the minimum variance.
RESOLUTION = 1 / 1_024

# Prior standard deviation of each feature, for when there are too few documents to estimate it.
PRIOR_STDDEV = 0.04

DISTANCE_BINS_PER_DOUBLING = 16

# Fraction of a normally distributed population that the reweighting step retains.
REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class QualityRule:
    """Rejection thresholds and estimator settings for the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated n-grams. Otherwise it is an outlier if its distance exceeds the ``confidence`` quantile for a
    normally distributed population. Short texts have more sampling noise, so their variance is scaled up, doubling at
    ``noisy_words`` words.

    ``support`` is the fraction of a population, closest first, used for the raw estimate. ``even_population`` is the
    document count at which an estimate and its parent have equal shrinkage weight. Iteration stops once every log
    determinant decreases by less than ``tolerance``, or after ``max_steps`` steps.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.9999
    noisy_words: int = 300
    support: float = 0.5
    even_population: int = 50
    tolerance: float = 0.05
    max_steps: int = 30

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.support < 1
            and 0 < self.confidence < 1
            and self.min_words > 0
            and self.max_steps > 0
        ):
            raise ValueError(
                "support must lie in [0.5, 1), confidence in (0, 1), and min_words and max_steps above 0"
            )


def evaluate_quality(docs: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Apply the base rules and the outlier test to each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns the ``compute_text_statistics`` columns plus ``base_failed``, the robust Mahalanobis ``distance``, whether
    the fit ``converged``, and ``kept``. Documents that fail the base rules, including null and empty texts, are
    rejected and excluded from fitting. All others get a distance, computed the same way regardless of source size.

    Long texts are not truncated. A null language or source forms its own group. Duplicate rows are each counted and
    get the same result. IDs are passed through unchanged, and empty input returns no rows.
    """
    stats_df = checkpoint(compute_text_statistics(docs))
    too_repetitive = 100 * col("n_repeat_words") > rule.max_repeat_percent * col(
        "n_words"
    )
    stats_df = stats_df.withColumn(
        "base_failed", (col("n_words") < rule.min_words) | too_repetitive
    )
    length_weight = try_divide("n_words", col("n_words") + rule.noisy_words)
    features_df = stats_df.withColumns(
        {
            "vector": when(~col("base_failed"), _transformed_statistics()),
            "weight": ceil(64 * length_weight) / 64,
        }
    )

    def build_population_key(level: Column, prefix: str = "") -> Column:
        """Build the grouping key for a level: 0 for the corpus, 1 for a language, 2 for a source within a language."""
        key_cols = [
            when(level > n, col(prefix + name)).alias(name)
            for n, name in enumerate(["lang", "source"])
        ]
        return struct(level.alias("level"), *key_cols)

    population_keys = [build_population_key(lit(level)) for level in range(3)]
    level_col = col("population.level")
    salt = compute_salt("doc_id", "text_hash")
    min_stddevs = list(MIN_STDDEV.values())
    n_features = len(MIN_STDDEV)
    samples_df = features_df.where(~col("base_failed")).select(
        "doc_id",
        "text_hash",
        "vector",
        "weight",
        explode(array(*population_keys)).alias("population"),
    )
    estimates_df = checkpoint(fit_robust_estimates(samples_df, salt, min_stddevs, rule))

    prior_covariance = _build_symmetric_matrix(
        lambda i, j: f"{max(PRIOR_STDDEV, min_stddevs[i]) ** 2 * (i == j)}d", n_features
    ).alias("covariance")
    corpus_df = estimates_df.where(level_col == 0)
    shrunk_df = _shrink_estimates(
        corpus_df.withColumn("wider", struct("center", prior_covariance, "converged")),
        rule.even_population,
    )
    for level in (1, 2):
        child_df = estimates_df.where(level_col == level).withColumn(
            "in", build_population_key(level_col - 1, "population.")
        )
        parent_df = shrunk_df.select(
            col("population").alias("in"), struct(shrunk_df.columns[1:]).alias("wider")
        )
        shrunk_df = _shrink_estimates(
            join_lookup(child_df, parent_df, "in", compute_salt("population")),
            rule.even_population,
        )
    model_df = shrunk_df.select(
        "population",
        "center",
        "converged",
        _invert_covariance(n_features)["precision"].alias("precision"),
    )

    max_distance = math.sqrt(_chi_square_quantile(rule.confidence, n_features))
    return (
        join_lookup(
            features_df.withColumn("population", population_keys[-1]),
            model_df,
            "population",
            salt,
        )
        .select(
            *stats_df.columns,
            sqrt(_squared_mahalanobis_distance(n_features)).alias("distance"),
            "converged",
        )
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base statistics and whether it passes the base rules and the outlier test."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return counts over each full text, with ``doc_id``, ``lang``, ``source`` and ``text_hash`` (its ``xxhash64``).

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by 8-grams that occur at least
    twice, and ``n_stutters`` counts words identical to the next word. ``n_capitalised`` counts words with an uppercase
    letter, and ``n_marked`` counts words with a digit or punctuation. These two count words rather than characters so
    that one long number or key does not skew a document's statistics.
    """
    text = coalesce("text", lit(""))
    df = docs.select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        xxhash64("text").alias("text_hash"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}\S*+")).cast("long").alias("n_capitalised"),
        regexp_count(text, lit(r"[!-@\[-`{-~]\S*+")).cast("long").alias("n_marked"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("runs"),
    )
    equals_next = zip_with(
        "runs", F.slice("runs", 2, F.size("runs")), lambda a, b: a.eqNullSafe(b)
    )
    df = df.withColumns(
        {
            "n_words": F.size("runs").cast("long"),
            "word_chars": length(array_join("runs", "")).cast("long"),
            "n_stutters": F.size(array_remove(equals_next, False)).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(array_distinct("lines"))).cast(
                "long"
            ),
        }
    ).drop("lines")

    # Replace each word with a 64-bit hash of the 2-gram, then 4-gram, then 8-gram starting at its position.
    for width in (1, 2, 4):
        shifted = F.slice("runs", width + 1, F.size("runs"))
        df = df.withColumn(
            "runs", zip_with("runs", shifted, lambda a, b: xxhash64(a, b))
        )
    df = df.withColumn(
        "runs",
        F.slice("runs", 1, greatest(F.size("runs") - REPEAT_NGRAM_SIZE + 1, lit(0))),
    )

    # Sort so that duplicate n-grams are adjacent. Most texts have no duplicates and skip the sort.
    indexed_ngrams = transform(
        "runs",
        lambda ngram_hash, index: struct(ngram_hash.alias("run"), index.alias("place")),
    )
    df = df.withColumn(
        "sorted",
        when(
            F.size(array_distinct("runs")) < F.size("runs"), sort_array(indexed_ngrams)
        ),
    )
    duplicate_positions = zip_with(
        "sorted",
        F.slice("sorted", 2, F.size("sorted")),
        lambda a, b: when(a.run == b.run, array(a.place, b.place)),
    )
    df = df.withColumn(
        "starts", sort_array(flatten(array_compact(duplicate_positions)))
    )
    covered_word_counts = zip_with(
        "starts",
        F.slice("starts", 2, F.size("starts")),
        lambda a, b: least(b - a, lit(REPEAT_NGRAM_SIZE)),
    )
    n_repeat_words = coalesce(
        aggregate(covered_word_counts, lit(0), lambda acc, count: acc + count), lit(0)
    )
    return df.withColumn("n_repeat_words", n_repeat_words.cast("long")).drop(
        "runs", "sorted", "starts"
    )


def fit_robust_estimates(
    samples_df: DataFrame, salt: Column, min_stddevs: Sequence[float], rule: QualityRule
) -> DataFrame:
    """Fit a reweighted MCD estimate for each ``population`` in ``samples_df``.

    The covariance of each ``vector`` is assumed to be the population covariance divided by its ``weight``.

    Returns each population's ``size``, ``center`` and ``covariance``, the ``raw_center`` and ``log_det`` of its most
    concentrated subset, and whether the fit ``converged``. C-steps only reach a local minimum, so they run from two
    initializations and the fit with the smaller determinant is kept. One uses all samples equally, and the other uses
    those closest to zero in every feature but the first. To handle ties, all samples in the distance bin at the
    support cutoff are included with the same fractional weight.
    """
    n_features = len(min_stddevs)
    index_pairs = list(combinations_with_replacement(range(len(min_stddevs)), 2))
    initial_estimates = [
        struct(
            lit(start_id).alias("start"),
            lit([0.0] * n_features).alias("center"),
            _build_symmetric_matrix(
                lambda i, j: f"{start_id * (i == j > 0)}d", n_features
            ).alias("precision"),
            lit(math.inf).alias("log_det"),
        )
        for start_id in (0, 1)
    ]
    populations_df = checkpoint(samples_df.groupBy("population").count())
    n_partitions = estimate_task_count(
        samples_df.sparkSession, populations_df.agg(F.sum("count")).first()[0] or 0
    )
    samples_df = samples_df.coalesce(n_partitions)
    estimates_df = populations_df.coalesce(n_partitions).select(
        "population", inline(array(*initial_estimates))
    )
    can_broadcast = is_broadcastable(estimates_df)

    def join_to_samples(lookup_df: DataFrame) -> DataFrame:
        if can_broadcast:
            return samples_df.join(broadcast(lookup_df), "population")
        return join_salted(samples_df, lookup_df, "population", salt).where(
            isnotnull("start")
        )

    squared_distance, moment_terms = _squared_mahalanobis_distance(n_features), {
        "count": "1",
        "sum": "weight",
    }
    moment_terms |= {f"sum_{i}": f"weight * vector[{i}]" for i in range(n_features)}
    moment_terms |= {
        f"sum_{i}_{j}": f"weight * vector[{i}] * vector[{j}]" for i, j in index_pairs
    }
    distance_bin = floor(
        DISTANCE_BINS_PER_DOUBLING * log2(squared_distance + 1e-6)
    ).alias("shell")
    bin_sums = [expr(f"sum({term}) AS {name}") for name, term in moment_terms.items()]

    fit_window = Window.partitionBy("population", "start")
    remaining_support = (
        rule.support * F.sum("count").over(fit_window)
        - F.sum("count").over(fit_window.orderBy("shell"))
        + col("count")
    )
    bin_fraction = least(remaining_support / col("count"), lit(1.0))
    support_sums = [expr(f"sum(part * {name}) AS {name}") for name in moment_terms]
    estimate_cols = _estimate_center_and_covariance(rule.support, min_stddevs)
    inverse_col = _invert_covariance(n_features).alias("inverse")
    has_converged = col("previous") - col("log_det") < rule.tolerance

    for _ in range(rule.max_steps):
        estimates_df = checkpoint(
            join_to_samples(estimates_df)
            .groupBy(
                "population", "start", col("log_det").alias("previous"), distance_bin
            )
            .agg(*bin_sums)
            .coalesce(n_partitions)
            .withColumn("part", bin_fraction)
            .where(col("part") > 0)
            .groupBy("population", "start", "previous")
            .agg(*support_sums)
            .select("population", "start", "previous", *estimate_cols)
            .select("population", "start", "previous", "center", inverse_col)
            .select("population", "start", "previous", "center", "inverse.*")
            .coalesce(n_partitions)
        )
        if estimates_df.where(~has_converged).isEmpty():
            break
    else:
        logger.warning(
            "some quality estimates had not converged after %d steps", rule.max_steps
        )

    best_fit = F.min(
        struct(
            "log_det", "start", "center", "precision", has_converged.alias("converged")
        )
    ).alias("best")
    is_inlier = squared_distance <= _chi_square_quantile(
        REWEIGHTING_QUANTILE, n_features
    )
    raw_fit_cols = [
        "population",
        col("center").alias("raw_center"),
        "log_det",
        "converged",
    ]
    return (
        join_to_samples(
            estimates_df.groupBy("population")
            .agg(best_fit)
            .select("population", "best.*")
        )
        .withColumn("near", is_inlier.cast("int"))
        .groupBy(*raw_fit_cols)
        .agg(
            F.count("*").alias("size"),
            *(
                expr(f"sum(near * {term}) AS {name}")
                for name, term in moment_terms.items()
            ),
        )
        .select(
            "population",
            "size",
            *_estimate_center_and_covariance(REWEIGHTING_QUANTILE, min_stddevs),
            "raw_center",
            "log_det",
            "converged",
        )
        .coalesce(n_partitions)
    )


def _estimate_center_and_covariance(
    support_fraction: float, min_stddevs: Sequence[float]
) -> list[Column]:
    """Estimate ``center`` and ``covariance`` from moment sums over the closest ``support_fraction`` of a population."""
    n_features = len(min_stddevs)
    # Truncating a normal distribution reduces its covariance. The consistency factor corrects for this bias.
    consistency_factor = support_fraction / _chi_square_cdf(
        _chi_square_quantile(support_fraction, n_features), n_features + 2
    )

    def build_entry_sql(i: int, j: int) -> str:
        covariance_sql = (
            f"{consistency_factor}d * (sum_{i}_{j} - sum_{i} * sum_{j} / sum) / count"
        )
        return (
            covariance_sql
            if i != j
            else f"greatest({covariance_sql}, {min_stddevs[i] ** 2}d) + {RESOLUTION**2}d"
        )

    center_sql = ", ".join(f"sum_{i} / sum" for i in range(n_features))
    return [
        expr(f"array({center_sql}) AS center"),
        _build_symmetric_matrix(build_entry_sql, n_features).alias("covariance"),
    ]


def _shrink_estimates(estimates_df: DataFrame, equal_weight_size: int) -> DataFrame:
    """Shrink each estimate toward its parent in ``wider``. The offset between their centers adds to the covariance."""
    weight = col("size") ** 2 / (col("size") ** 2 + equal_weight_size**2)
    parent = col("wider")
    center_offset = zip_with("center", parent["center"], lambda a, b: a - b)

    def shrink_covariance_row(row: Column, i: Column) -> Column:
        parent_row = zip_with(
            parent["covariance"][i],
            "shift",
            lambda x, delta: x + weight * col("shift")[i] * delta,
        )
        return zip_with(row, parent_row, lambda a, b: weight * a + (1 - weight) * b)

    return estimates_df.withColumn("shift", center_offset).select(
        "population",
        zip_with(parent["center"], "shift", lambda x, delta: x + weight * delta).alias(
            "center"
        ),
        transform("covariance", shrink_covariance_row).alias("covariance"),
        (col("converged") & parent["converged"]).alias("converged"),
    )


def _transformed_statistics() -> Column:
    """Build the feature vector, using log and square root transforms to make it roughly normal for clean texts."""
    features = {
        "word_length": log(try_divide("word_chars", "n_words")),
        "capitalised": sqrt(try_divide("n_capitalised", "n_words")),
        "marked": sqrt(try_divide("n_marked", "n_words")),
        "symbols": sqrt(try_divide("n_symbols", "word_chars")),
        # Smooth the denominator, since one duplicate among three lines is weak evidence.
        "repeated_lines": sqrt(col("n_dup_lines") / (col("n_lines") + 5)),
        "repeated_words": sqrt(try_divide("n_repeat_words", "n_words")),
        "stutters": sqrt(try_divide("n_stutters", "n_words")),
    }
    # Quantizing keeps floating-point sums exact, so the estimates do not depend on row order.
    return array(
        *(rint(features[name] / RESOLUTION) * RESOLUTION for name in MIN_STDDEV)
    )


def _build_symmetric_matrix(
    build_entry_sql: Callable[[int, int], str], size: int
) -> Column:
    """Build a symmetric matrix from SQL expressions for its upper triangle, including the diagonal.

    Expressions with many terms are much faster to build as SQL strings than through the Column API.
    """
    rows = (
        ", ".join(build_entry_sql(min(i, j), max(i, j)) for j in range(size))
        for i in range(size)
    )
    return array(*(expr(f"array({row})") for row in rows))


def _squared_mahalanobis_distance(n_features: int) -> Column:
    """Compute the squared Mahalanobis distance of ``vector`` from ``center``, using ``precision`` times ``weight``."""
    offsets = [f"(vector[{i}] - center[{i}])" for i in range(n_features)]
    index_pairs = combinations_with_replacement(range(n_features), 2)
    quadratic_form = " + ".join(
        f"{1 + (i != j)} * precision[{i}][{j}] * {offsets[i]} * {offsets[j]}"
        for i, j in index_pairs
    )
    return expr(f"weight * abs({quadratic_form})")


def _invert_covariance(n_features: int) -> Column:
    """Compute the inverse (``precision``) and ``log_det`` of a nonsingular ``covariance`` by Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        matrix = state["precision"]
        pivot = state["precision"][k][k]

        def update_row(row: Column, i: Column) -> Column:
            return transform(
                row,
                lambda value, j: when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - row[k] * matrix[k][j] / pivot),
            )

        return struct(
            transform(matrix, update_row).alias("precision"),
            (state["log_det"] + log(pivot)).alias("log_det"),
        )

    initial_state = struct(
        col("covariance").alias("precision"), lit(0.0).alias("log_det")
    )
    return aggregate(lit(list(range(n_features))), initial_state, eliminate)


def _chi_square_cdf(x: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (degrees_of_freedom / 2 + k for k in range(400))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high
