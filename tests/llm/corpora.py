"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earlywarn.storage import create_small_dataframe

SYLLABLES = "ba ko mi ré su ta ne lo pi da fu ge an er in".split()

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "key row size rank block node start end leak spans n_words text_hash kept vector weight shard hits".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randint(0, 1)] = rng.choices(
            SYLLABLES[:3], k=rng.randint(len(words) < 2, 1)
        )
    return " ".join(words)


# Covers null and duplicate IDs, duplicate rows, and null, empty, unusual Unicode and very long texts.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, ""),
    (None, None),
    (None, generate_prose(901, 90)),
    (904, generate_prose(901, 90)),
    (None, generate_prose(902, 90)),
    (905, generate_prose(903, 90)),
    (905, generate_prose(903, 90)),
    (906, generate_prose(904, 90)),
    (906, generate_prose(905, 90)),
    (
        -7,
        "İSTANBUL ΟΔΟΣ ǅ e\u0301 \u0301a \U0001f600\U0001f600 no\u00a0break \x00 \ufeff 漢字。",
    ),
    (2**62, "x" * 3_000),
    (907, generate_prose(906, 40_000)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add the conflicting columns."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    ).repartition(3, "doc_id")
