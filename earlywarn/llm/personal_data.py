"""Finding and masking personal data: patterns propose spans, checksums confirm them, and nearby words adjust the score.

Everything is a DataFrame expression over one row, so nothing is shuffled. The patterns are possessive and start only at
the beginning of a run, which keeps them linear and off the stack on very long runs of letters or digits.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    greatest,
    isnull,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

# Context window size in characters on each side of a match, and the score adjustments for keywords found in it.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20

# Keywords that suggest the number following them is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
    "part",
    "commit",
    "checksum",
)

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data.

    A match of ``pattern`` that passes ``is_valid`` gets a base score of ``points`` out of 100, plus a bonus if a
    ``context`` keyword is nearby.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    points: int
    context: tuple[str, ...]


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = regexp_replace(match, "[^0-9]", "")
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, index: when(
            index % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
    return F.length(digits).between(13, 19) & (checksum % 10 == 0)


def build_iban_pattern() -> str:
    """Build an IBAN regex with country-specific lengths, so a trailing word such as EUR is not captured."""
    country_patterns = [
        rf"(?:{countries.replace(' ', '|')})..(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = r"....(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters, ignoring spaces, and a valid mod-97 checksum.

    The remainder must be 1 after moving the first four characters to the end and mapping letters to 10 through 35.
    """
    normalized = regexp_replace(match, " ", "")
    rotated = concat(substring(normalized, 5, 30), substring(normalized, 1, 4))
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return F.length(normalized).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Validate the ABA checksum: the nine digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    terms = zip_with(
        split(match, ""),
        lit([3, 7, 1] * 3),
        lambda digit, weight: digit.cast("int") * weight,
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


# These formats are distinctive enough to meet the default score threshold in any context.
CONTACT_AND_CARD_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        90,
        ("email", "mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: forall(
            split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        70,
        ("ip", "address", "host", "server", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        is_card_number,
        80,
        ("card", "credit", "debit", "visa", "mastercard", "amex", "payment"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: regexp_count(match, lit("[0-9]")).between(9, 15),
        70,
        ("phone", "telephone", "tel", "call", "mobile", "fax"),
    ),
)

# The routing and secret recognizers need a context keyword to meet the default score threshold.
ACCOUNT_AND_SECRET_RECOGNIZERS = (
    Recognizer(
        "iban",
        build_iban_pattern(),
        is_iban,
        80,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "access_key",
        r"AKIA[A-Z0-9]{16}\b",
        lambda match: lit(True),
        80,
        ("aws", "key", "access"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        50,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        is_routing_number,
        30,
        ("routing", "aba", "bank", "wire"),
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:]\x20?["']?)[A-Za-z0-9][A-Za-z0-9_+/-]{19,}+""",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        30,
        ("token", "key", "apikey", "secret", "password", "credential"),
    ),
)

RECOGNIZERS = CONTACT_AND_CARD_RECOGNIZERS + ACCOUNT_AND_SECRET_RECOGNIZERS

# Every valid match of the built-in recognizers contains this pattern.
PREFILTER_PATTERN = "[0-9@]|AKIA"


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    screen: str = PREFILTER_PATTERN,
) -> DataFrame:
    """Find personal data in the whole texts of ``docs`` (``doc_id``, ``text``).

    Each kind takes its leftmost matches that do not overlap, and drops those that fail without trying again. Every
    valid match must contain the pattern ``screen``, so that texts without it need only one scan.

    Returns one row for each input row: ``doc_id``, ``spans`` and ``masked_text``. A span has ``start`` and ``end``
    (code points, exclusive), ``kind`` and ``score``. Spans are ordered by recognizer and then by start, and those of
    different kinds may overlap. In the masked text, each run of overlapping spans is replaced as in ``[EMAIL]``.

    A null text has no spans and stays null, and a very long one is searched whole. Rows do not affect each other, so
    ids may be null or repeated. An empty table gives no rows.
    """
    search_text = when(col("text").rlike(screen), col("text")).otherwise("")
    candidate_cols, span_arrays = {}, []
    for index, recognizer in enumerate(recognizers):
        candidate_cols[f"matches_{index}"] = regexp_extract_all(
            "searched", lit(recognizer.pattern), 0
        )
        candidate_cols[f"gaps_{index}"] = split("searched", recognizer.pattern)
        span_arrays.append(
            _score_valid_matches(
                recognizer, col(f"matches_{index}"), col(f"gaps_{index}")
            )
        )
    spans_df = (
        docs.select("doc_id", "text", search_text.alias("searched"))
        .withColumns(candidate_cols)
        .select(
            "doc_id",
            "text",
            F.filter(concat(*span_arrays), lambda span: span.score >= min_score).alias(
                "spans"
            ),
        )
        # UTF-32 uses four bytes per code point, so substrings can be sliced without scanning from the start.
        .withColumn("wide", when(size("spans") > 0, encode("text", "UTF-32")))
        .withColumn("in_order", sort_array("spans"))
    )

    def build_masked_segment(span: Column, prev_end: Column) -> Column:
        """Return the unmasked text before a span plus its placeholder, or the remaining text after the last span."""
        gap_end = coalesce(span.start, F.length("text"))
        gap_bytes = concat(
            lit(codecs.BOM_UTF32_BE),
            substring("wide", 4 * prev_end + 1, 4 * (gap_end - prev_end)),
        )
        placeholder = concat(lit("["), upper(span.kind), lit("]"))
        return when(
            gap_end >= prev_end, concat_ws("", decode(gap_bytes, "UTF-32"), placeholder)
        )

    segments = zip_with(
        "in_order",
        array_prepend(_prefix_scan(col("in_order.end"), greatest), 0),
        build_masked_segment,
    )
    masked_text = when(isnull("wide"), col("text")).otherwise(array_join(segments, ""))
    return spans_df.select("doc_id", "spans", masked_text.alias("masked_text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its e-mail and IP addresses, cards and phone numbers, and all spans of personal data."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kinds = [recognizer.kind for recognizer in CONTACT_AND_CARD_RECOGNIZERS]

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    other_kinds = {kind: array_remove("spans.kind", kind) for kind in kinds}
    return find_personal_data(docs).select(
        "doc_id",
        *(
            (size("spans") - size(other_kinds[kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span.kind.isin(kinds))), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def _score_valid_matches(
    recognizer: Recognizer, matches: Column, gaps: Column
) -> Column:
    """Return the valid matches as scored spans.

    The text alternates between ``gaps`` and ``matches``, so their cumulative lengths give the span offsets.
    """
    match_count = size(matches)
    gaps_before = F.slice(gaps, 1, match_count)
    gaps_after = F.slice(gaps, 2, match_count)
    end_offsets = _prefix_scan(
        zip_with(
            gaps_before, matches, lambda gap, match: F.length(gap) + F.length(match)
        ),
        operator.add,
    )
    candidates = arrays_zip(
        matches.alias("match"),
        end_offsets.alias("end"),
        gaps_before.alias("before"),
        gaps_after.alias("after"),
    )

    def contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
        return text.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})").cast(
            "int"
        )

    def build_span(candidate: Column) -> Column:
        leading = right(candidate.before, lit(CONTEXT_CHARS))
        trailing = left(candidate.after, lit(CONTEXT_CHARS))
        bonus = CONTEXT_BONUS * contains_keyword(
            concat_ws(" ", leading, trailing), recognizer.context
        )
        points = (
            recognizer.points
            + bonus
            - NEGATIVE_CONTEXT_PENALTY
            * contains_keyword(leading, NEGATIVE_CONTEXT_WORDS)
        )
        return struct(
            (candidate.end - F.length(candidate.match)).alias("start"),
            candidate.end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            (least(points, lit(100)) / 100).alias("score"),
        )

    valid_matches = F.filter(
        candidates, lambda candidate: recognizer.is_valid(candidate.match)
    )
    return when(match_count > 0, transform(valid_matches, build_span)).otherwise(
        array()
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = F.slice(
            concat(array_repeat(lit(0), F.pow(2.0, step).cast("int")), acc),
            1,
            size(acc),
        )
        return zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    return aggregate(
        sequence(lit(0), F.length(F.bin(size(values))) - 1), values, scan_step
    )
