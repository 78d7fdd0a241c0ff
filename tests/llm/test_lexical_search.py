from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import lit

from earlywarn import storage
from earlywarn.llm import lexical_search
from earlywarn.llm.lexical_search import (
    IndexBlock,
    Bm25,
    CorpusStats,
    TopKCollector,
    Query,
    build_index,
    search,
)
from earlywarn.storage import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_prose


def make_queries_df(spark, items):
    conflicting_columns = dict.fromkeys(
        ["query", "rank", "doc_id", "score"], lit("clash")
    )
    return create_small_dataframe(
        spark, items, "item_id bigint, text string"
    ).withColumns(conflicting_columns)


@pytest.fixture(scope="module")
def given_items(data_dir):
    return [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("index", "pass_bytes"),
    [({}, 2**20), ({"bits_per_key": 1, "probes": 1, "block_bytes": 3_000}, 400)],
)
def test_rankings_match_brute_force_regardless_of_filter_settings(
    spark, tmp_path, index, pass_bytes
):
    rows = [
        (doc_id, generate_prose(doc_id, 5 + 3 * doc_id)) for doc_id in range(150)
    ] + EDGE_CASE_DOCS
    # Add more tied scores than fit in the top k, and a term with every frequency from 0 to 29.
    rows += [(300 - i, "One of many Copies.") for i in range(70)] + [
        (None, "one of many copies")
    ]
    rows += [
        (400 + count, "echo " * count + "x " * (30 - count)) for count in range(30)
    ]
    items = [
        (0, generate_prose(40, 30)),
        (1, "COPIES, copies"),
        (2, "echo"),
        (3, generate_prose(901, 90)),
        (4, generate_prose(7, 3_000)),
    ]
    items += [
        (5, None),
        (6, ""),
        (7, "unheard-of"),
        (None, "İSTANBUL ΟΔΟΣ οδος"),
        (1, generate_prose(903, 9)),
        (2, "echo"),
    ]
    build_index(documents(spark, rows), f"{tmp_path}/index", **index)
    actual = search(
        make_queries_df(spark, items), f"{tmp_path}/index", pass_bytes=pass_bytes
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force.rank_documents(rows, items)
    )


def test_upper_bounds_hold_and_prune_most_documents(
    spark, tmp_path, given_docs, given_items
):
    build_index(documents(spark, given_docs).coalesce(1), f"{tmp_path}/index")
    blocks_df = spark.read.parquet(f"{tmp_path}/index/blocks")
    corpus_stats = CorpusStats(
        **storage.read_json(spark, f"{tmp_path}/index/corpus.json")
    )
    query_rows = [
        Row(query=item_id, text=text.encode()) for item_id, text in given_items
    ]
    terms, weighted_queries = lexical_search._build_weighted_queries(
        query_rows, blocks_df, corpus_stats
    )
    rescored = []

    class SpyIndexBlock(IndexBlock):
        def scores(self, query, doc_indices):
            rescored.extend(doc_indices)
            return super().scores(query, doc_indices)

    block = SpyIndexBlock(
        blocks_df.toArrow().to_batches()[0], terms, corpus_stats, Bm25()
    )
    texts_by_id = dict(given_docs)
    block_docs = [(doc_id, texts_by_id[doc_id]) for doc_id in block.doc_ids]
    assert len(block_docs) == len(given_docs)
    for fields, scores in zip(
        weighted_queries,
        brute_force.compute_bm25_scores(block_docs, [text for _, text in given_items]),
    ):
        assert np.all(block.upper_bounds(Query(*fields)) >= scores)
        TopKCollector(Query(*fields), top=20).offer(block)
    assert len(rescored) < 0.1 * len(given_docs) * len(given_items)


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None), (2, "?")], [(1, "a")]),
        ([(1, "a")], [(1, "!")]),
    ],
)
def test_no_matching_terms_returns_no_rows(spark, tmp_path, rows, items):
    build_index(documents(spark, rows), f"{tmp_path}/index")
    assert search(make_queries_df(spark, items), f"{tmp_path}/index").collect() == []


def test_benchmark_rankings_match_brute_force(spark, data_dir, given_docs, given_items):
    rankings_df = lexical_search.benchmark_rankings(spark, data_dir)
    assert rankings_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, rankings_df.collect())) == sorted(
        brute_force.rank_documents(given_docs, given_items)
    )
