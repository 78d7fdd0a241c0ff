"""Test every operator on an empty table and on a text larger than the slice size that tasks process."""

import pytest
from pyspark.sql.functions import col, lit

from earlywarn.llm import (
    lexical_search,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    suffix_dedup,
    token_store,
)
from earlywarn.llm.decontamination import decontaminate
from earlywarn.llm.words import SLICE_BYTES
from earlywarn.storage import create_small_dataframe
from tests.llm.corpora import documents, generate_prose

# Both documents end with this passage, so an operator must process the entire long document to find it.
SHARED_SUFFIX = f"{generate_prose(1, 96)} Released under the MIT License."
LONG_TEXT = f"{generate_prose(2, 360_000)}\n{SHARED_SUFFIX}"


def items(docs):
    return create_small_dataframe(
        docs.sparkSession,
        [(1, SHARED_SUFFIX), (2, "released")],
        "item_id bigint, text string",
    )


def searched(docs, path):
    lexical_search.build_index(docs, path, block_bytes=SLICE_BYTES)
    return lexical_search.search(items(docs), path).where(col("item_id") == 2)


# Each operator is paired with a SQL predicate that its output row for the long text must satisfy.
OPERATORS = {
    "lines": (
        lambda docs, _: line_dedup.deduplicate_units(docs),
        f"removed[0].end = {len(LONG_TEXT)}",
    ),
    "strings": (
        lambda docs, _: suffix_dedup.remove_repeated_strings(docs),
        "removed[0].end = n_bytes",
    ),
    "groups": (
        lambda docs, _: near_duplicates.find_near_duplicate_groups(docs),
        "n_shingles > 360000",
    ),
    "statistics": (
        lambda docs, _: quality.compute_text_statistics(docs),
        "n_words = 360101",
    ),
    "mix": (
        lambda docs, _: mixing.mix_sources(docs, lit(1), budget_share=2).documents,
        "taken = 720202",
    ),
    "licenses": (
        lambda docs, _: licenses.scan_licenses(docs),
        "matches[0].label = 'mit'",
    ),
    "personal data": (
        lambda docs, _: personal_data.find_personal_data(docs),
        "endswith(masked_text, 'License.')",
    ),
    "leaks": (lambda docs, _: decontaminate(docs, items(docs)), "leak.n_hit = 101"),
    "leaks in parts": (
        lambda docs, _: decontaminate(docs, items(docs), part_bytes=99),
        "leak.n_hit = 101",
    ),
    "token ids": (token_store.store_and_check, "n_tokens > 360101"),
    "search": (searched, "rank = 2"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_text_larger_than_slice_is_fully_processed(spark, tmp_path, name):
    assert len(LONG_TEXT.encode()) > SLICE_BYTES
    operator, predicate = OPERATORS[name]
    result_df = operator(
        documents(spark, [(1, SHARED_SUFFIX), (2, LONG_TEXT)]), f"{tmp_path}/new"
    )
    assert result_df.where(col("doc_id") == 2).selectExpr(predicate).collect() == [
        (True,)
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert OPERATORS[name][0](documents(spark, []), f"{tmp_path}/new").collect() == []
