import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from earlywarn.llm.line_dedup import deduplicated_lines
from earlywarn.llm.suffix_dedup import repeated_string_report
from earlywarn.llm.token_store import read_token_store
from earlywarn.storage import create_small_dataframe
from tests.building import configured
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_prose,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_prose(500, 30)
    clean_rows = [
        (doc_id, generate_prose(doc_id, 200), "en", ("a", "b", None)[doc_id % 3])
        for doc_id in range(90)
    ]
    # The first text is deliberately corrupted.
    bad_texts = [
        generate_prose(100, 200).replace(" ", "$$$ "),
        clean_rows[0][1],
        apply_random_edits(clean_rows[1][1], 0, 2),
    ]
    bad_texts.append(f"{generate_prose(103, 200)} {benchmark_text}")
    docs = documents(spark, [*clean_rows, *enumerate(bad_texts, 100), *EDGE_CASE_DOCS])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    tables = [
        pq.read_table(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs.columns for table in tables)
    filtered, deduplicated, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )
    assert filtered == Counter(
        [*range(90), 101, 102, 103, None, None, 904, 905, 905, 906, 906, 907]
    )
    assert (
        filtered - deduplicated == Counter([101, 102, None, 905])
        and deduplicated <= filtered
    )
    assert (
        deduplicated - decontaminated == Counter([103])
        and decontaminated <= deduplicated
    )
    assert all(count <= 2 * decontaminated[doc_id] for doc_id, count in mixed.items())

    words_before_mix = Counter()
    words_after_mix = Counter()
    for word_counts, table in zip((words_before_mix, words_after_mix), tables[2:]):
        for row in table.to_pylist():
            word_counts[row["source"]] += len(
                brute_force.split_on_whitespace(row["text"])
            )
    for source, target in brute_force.compute_mix_targets(words_before_mix).items():
        assert words_after_mix[source] == pytest.approx(
            target, abs=20_100 if source == "web" else 150
        )

    assert Counter(row.doc_id for row in result) == mixed
    assert (
        read_token_store(spark, f"{tmp_path}/out/token_store").count() == mixed.total()
    )

    # Each source is spread evenly across the store's thirds, and all its documents appear once before any repeats.
    stored_ids = [
        row.doc_id
        for row in sorted(result, key=lambda row: row.start)
        if row.doc_id in range(90)
    ]
    for source in range(3):
        source_doc_ids = [doc_id for doc_id in stored_ids if doc_id % 3 == source]
        assert len(set(source_doc_ids[: len(set(source_doc_ids))])) == len(
            set(source_doc_ids)
        )
        for chunk in np.array_split(stored_ids, 3):
            assert np.sum(chunk % 3 == source) == pytest.approx(
                len(source_doc_ids) / 3, abs=1.5
            )


def test_mixing_keeps_one_document_when_source_target_rounds_to_zero(spark, data_dir):
    rows = [
        (doc_id, generate_prose(doc_id, 200), "en", "aab"[doc_id % 3])
        for doc_id in range(39)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (50, generate_prose(50, 5_000), "en", "c"),
            (51, generate_prose(51, 8_000), "en", "d"),
        ],
    )
    assert (
        corpus_pipeline.mix_to_weights(spark, docs, data_dir)
        .where("source = 'c'")
        .count()
        == 1
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, data_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), data_dir
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 0),
        ("near_duplicates", 3),
        ("decontamination", 4),
        ("source_mixing", 0),
        ("token_ids", 4),
    ],
)
def test_stages_handle_null_and_blank_rows(spark, data_dir, name, count):
    docs = documents(
        spark,
        [
            (None, None, None, None),
            (None, None, None, None),
            (1, "", None, None),
            (2, ""),
        ],
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).count() == count


def test_results_are_unchanged_after_shuffle_file_loss(spark, small_data_dir):
    queries = (corpus_pipeline.run, deduplicated_lines, repeated_string_report)
    expected = [sorted(query(spark, small_data_dir).collect()) for query in queries]

    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    finished = threading.Event()
    affected_job_ids = set()

    def simulate_worker_loss():
        """Invalidate all shuffle files as if their worker had been lost, at most once per job."""
        while not finished.wait(0.4):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids.update(active_job_ids)
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    # A stage needs multiple tasks to lose only part of its output.
    multi_task_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, multi_task_conf), ThreadPoolExecutor(1) as pool:
        worker_loss_future = pool.submit(simulate_worker_loss)
        try:
            actual = [
                sorted(query(spark, small_data_dir).collect()) for query in queries
            ]
        finally:
            finished.set()
    worker_loss_future.result()

    jobs = filter(
        None,
        map(
            tracker.getJobInfo, range(min(affected_job_ids), max(affected_job_ids) + 1)
        ),
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)
    assert actual == expected
