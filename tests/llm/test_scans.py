"""Scans for personal data, licenses and benchmark items. All addresses, numbers and keys are made up for the tests."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from earlywarn.llm import decontamination, licenses, personal_data
from earlywarn.storage import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_prose,
)

CONTACT_KINDS = ("email", "ip", "card", "phone")
TEMPLATES = licenses.LICENSE_NAMES + licenses.LICENSE_NOTICES


def test_contact_spans_match_reference_patterns(spark):
    fragments = "a@b.c _d@e.f x@y @ . - + 1 25 256 0.0 001.2.3.4 ( ) é \U0001f600 4111111111111111 4111-1111".split()
    fragments += [
        " ",
        " ",
        "\n",
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "0" * 30,
        "9" * 12,
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(400)
    ] + EDGE_CASE_DOCS
    result = personal_data.find_personal_data(documents(spark, rows)).collect()
    spans = [
        (
            row.doc_id,
            *((s.kind, s.start, s.end) for s in row.spans if s.kind in CONTACT_KINDS),
        )
        for row in result
    ]
    assert Counter(spans) == Counter(
        (doc_id, *brute_force.find_contact_spans(text)) for doc_id, text in rows
    )


def test_masking_depends_on_checksums_and_context(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 today": "Pay to [IBAN] today",
        "BE68 5390 0754 7034 EUR 20": "[IBAN] EUR 20",
        "BE68539007547034 BIC ABCDBEBB": "[IBAN] BIC ABCDBEBB",
        "Pay to GB83WEST12345698765432 today": None,
        "Card 4111-1111-1111-1111, not 4111-1111-1111-1112": "Card [CARD], not 4111-1111-1111-1112",
        "Routing number 123456780.": "Routing number [ROUTING].",
        "They counted 123456780 stars": None,
        "Bank code 123456781": None,
        "SSN 123-45-6789": "SSN [SSN]",
        "Part 123-45-6789 and 000-45-6789": None,
        'api_key = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'api_key = "[SECRET]"',
        f"use AKIA{'X' * 16} here": "use [ACCESS_KEY] here",
        "commit: a1b2c3d4e5f6a7b8c9d0e1f2": None,
        "\ufeff\U0001f600 root@10.0.0.1\ufeff é 10.0.0.2": "\ufeff\U0001f600 [EMAIL]\ufeff é [IP]",
        None: None,
    }
    result = personal_data.find_personal_data(
        documents(spark, list(enumerate(cases)))
    ).collect()
    assert [row.masked_text for row in sorted(result)] == [
        masked or original for original, masked in cases.items()
    ]


def test_account_number_detection_matches_reference_checksums(spark):
    rng, rows, expected = random.Random(1), [], []
    for length, countries in personal_data.IBAN_COUNTRIES.items():
        account = "".join(rng.choices("0123456789ABCXYZ", k=length - 4))
        for check_digits in range(100):
            iban, routing = (
                f"{rng.choice(countries.split())}{check_digits:02d}{account}",
                f"{rng.randrange(10**9):09d}",
            )
            remainder = (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            )
            weighted_sum = sum(
                int(digit) * weight for digit, weight in zip(routing, [3, 7, 1] * 3)
            )
            rows.append((len(rows), f"{iban} EUR, routing {routing}"))
            expected.append(
                ["iban"] * (remainder == 1) + ["routing"] * (weighted_sum % 10 == 0)
            )
    result = sorted(personal_data.find_personal_data(documents(spark, rows)).collect())
    assert [
        [span.kind for span in row.spans if span.kind != "card"] for row in result
    ] == expected


def test_context_words_adjust_confidence_score(spark):
    rows = list(enumerate(["version 10.0.0.1", "see 10.0.0.1", "the server 10.0.0.1"]))
    result = personal_data.find_personal_data(documents(spark, rows)).collect()
    assert [row.spans[0].score for row in sorted(result)] == [0.5, 0.7, 1.0]


def test_long_repetitive_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "a@b.c, " * 30_000,
    ]
    result = sorted(
        personal_data.find_personal_data(
            documents(spark, list(enumerate(texts)))
        ).collect()
    )
    assert [len(row.spans) for row in result] == [0, 0, 0, 1, 30_000]
    assert result[4].masked_text == "[EMAIL], " * 30_000


def test_personal_data_report_matches_brute_force(spark, data_dir, given_docs):
    rows_by_id = {
        row.doc_id: row
        for row in personal_data.personal_data_report(spark, data_dir).collect()
    }
    for doc_id, text in given_docs:
        spans = brute_force.find_contact_spans(text)
        serialized, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        assert rows_by_id[doc_id][1:6] == (
            *(counts[kind] for kind in CONTACT_KINDS),
            brute_force.sha256(serialized),
        )
        assert rows_by_id[doc_id].spans.startswith(serialized)


@pytest.mark.parametrize("percent", [80, 45])
def test_license_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    rows = [
        (500, "ends in cc"),
        (501, "by mit"),
        (502, "cc by cc by cc x by"),
        *EDGE_CASE_DOCS,
    ]
    for doc_id in range(120):
        notices = [
            apply_random_edits(template.text, doc_id, doc_id % 3)
            for template in rng.sample(TEMPLATES, 3)
        ]
        rows.append(
            (
                doc_id,
                f" {generate_prose(doc_id, doc_id % 40)} ".join(notices).replace(
                    " to ", "\n * to "
                ),
            )
        )
    result = licenses.scan_licenses(documents(spark, rows), percent=percent).collect()
    expected = [
        (
            doc_id,
            len(brute_force.extract_normalized_words(text)),
            list(brute_force.find_license_matches(text, TEMPLATES, percent)),
        )
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, row.n_words, [match[:5] for match in row.matches])
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_prefers_most_specific_license_and_gives_edited_notice_partial_score(
    spark, tmp_path
):
    notices = {
        label: text
        for label, text in sorted(TEMPLATES, key=lambda template: len(template.text))
    }
    expected = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
        "A Creative Commons Attribution 4.0 work": "cc-by",
        "CC BY-NC-SA": "cc-by,cc-by-nc-sa",
        **{
            notices[label]: label
            for label in (
                "ofl",
                "mit",
                "lgpl",
                "agpl",
                "bsd-2-clause",
                "bsd-3-clause",
                "isc",
            )
        },
        " ".join(notices["gpl"].split()).replace(
            "GNU General Public License", "GNU GPL"
        ): "gpl",
    }
    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 31 * doc_id)} {text} {generate_prose(1, 50)}",
        )
        for doc_id, text in enumerate(expected)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = sorted(licenses.license_report(spark, str(tmp_path)).collect())
    assert [row.labels for row in result] == list(expected.values())
    assert 0.8 < result[-1].score < 1 == min(row.score for row in result[:-1])


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        licenses.scan_licenses(
            documents(spark, []), [licenses.Template("zlib", "zlib")]
        )


def test_license_report_matches_brute_force(spark, data_dir, given_docs):
    rows_by_id = {
        row.doc_id: row for row in licenses.license_report(spark, data_dir).collect()
    }
    ngram_labels = {
        tuple(brute_force.extract_normalized_words(text)): label
        for label, text in licenses.LICENSE_NAMES
    }
    for doc_id, text in given_docs:
        words, row = brute_force.extract_normalized_words(text), rows_by_id[doc_id]
        mentions = {
            pos: ngram_labels[ngram]
            for n in (2, 4)
            for pos, ngram in enumerate(brute_force.runs(words, n))
            if ngram in ngram_labels
        }
        position_bounds = (min(mentions, default=None), max(mentions, default=None))
        labels = sorted(set(mentions.values()))
        assert row[1:6] == (
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert ("all-rights-reserved" in row.labels) == (
            "all rights reserved" in " ".join(words)
        )
        assert row.score == bool(row.labels)


@pytest.mark.parametrize(("window", "part_bytes"), [(10, 2**21), (4, 300), (10, 20)])
def test_decontamination_matches_brute_force(spark, window, part_bytes):
    rng = random.Random(window)
    words = ["a", "B,", "c"] if window == 10 else ["a", "B,", "c", "é", "7", "x-y"]
    items = [
        (item_id, " ".join(rng.choices(words, k=rng.randint(6, 25))))
        for item_id in range(20)
    ]
    items += [
        (3, "Solo"),
        (20, "c c c c c"),
        (20, "c c c c c"),
        (21, None),
        (22, "?!"),
        (None, generate_prose(902, 30)),
    ]
    rows = [(doc_id, " ".join(rng.choices(words, k=doc_id))) for doc_id in range(150)]
    rows += [(200, f"solo; {items[0][1]} (é)"), *EDGE_CASE_DOCS]

    benchmark_df = create_small_dataframe(spark, items, "item_id bigint, text string")
    result = decontamination.decontaminate(
        documents(spark, rows), benchmark_df, window, 1.0, part_bytes
    ).collect()
    actual = []
    for row in result:
        hit_positions = tuple(
            pos
            for span in row.leak.spans
            for pos in range(span.first_word, span.end_word)
        )
        clean_words = [
            word
            for pos, word in enumerate(brute_force.extract_normalized_words(row.text))
            if pos not in hit_positions
        ]
        assert (
            row.leak.n_hit,
            brute_force.extract_normalized_words(row.leak.clean_text),
            row.spans,
        ) == (len(hit_positions), clean_words, "clash")
        actual.append(
            (row.doc_id, row.leak.n_words, hit_positions, tuple(row.leak.item_ids))
        )
    assert Counter(actual) == Counter(brute_force.leaks(rows, items, window))


def test_partitioned_benchmark_gives_same_result_in_three_scans(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", lit(0).alias("digest")
    )
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    expected = sorted(decontamination.decontaminate(docs_df, benchmark_df).collect())
    result_df = decontamination.decontaminate(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, part_bytes=32
    )
    assert sorted(result_df.collect()) == expected and any(
        row.leak.n_hit for row in expected
    )
    assert rows_read.value == 3 * len(expected)


@pytest.mark.parametrize("part_bytes", [2**21, 1])
def test_longest_match_ignores_partial_overlap_shorter_than_window(spark, part_bytes):
    benchmark_df = create_small_dataframe(
        spark, [(1, "c d"), (2, "a b c d e f g h i j k")], "item_id int, text string"
    )
    result_df = decontamination.decontaminate(
        documents(spark, [(0, "a b c d x")]), benchmark_df, part_bytes=part_bytes
    )
    assert result_df.select("leak.longest_match", "leak.item_ids").collect() == [
        (2, ["1"])
    ]


def test_partitioned_benchmark_without_words_leaves_text_unchanged(spark):
    benchmark_df = create_small_dataframe(
        spark, [(1, "?!"), (2, None), (None, "")], "item_id int, text string"
    )
    result_df = decontamination.decontaminate(
        documents(spark, EDGE_CASE_DOCS), benchmark_df, part_bytes=1
    )
    assert [row.leak.clean_text == row.text for row in result_df.collect()] == [
        True
    ] * len(EDGE_CASE_DOCS)


def test_removes_long_matches_and_rejects_heavily_contaminated_documents(spark):
    item = generate_prose(1, 24)
    clean_text = generate_prose(2, 60)
    nine_words = " ".join(item.split()[:9])
    docs_df = documents(
        spark,
        [
            (0, f"{clean_text} «  {item} {clean_text}"),
            (1, f"Quiz: {item}"),
            (2, nine_words),
            (3, None),
        ],
    )
    result_df = decontamination.decontaminate(
        docs_df,
        create_small_dataframe(spark, [("q", item)], "item_id string, text string"),
    )
    assert sorted(
        result_df.select(
            "doc_id", "leak.longest_match", "leak.rejected", "leak.clean_text"
        ).collect()
    ) == [
        (0, 24, False, f"{clean_text} «  . {clean_text}"),
        (1, 24, True, None),
        (2, 0, False, nine_words),
        (3, 0, False, None),
    ]


def test_empty_benchmark_leaves_text_unchanged(spark):
    benchmark_df = create_small_dataframe(spark, [], "item_id int, text string")
    result_df = decontamination.decontaminate(
        documents(spark, EDGE_CASE_DOCS), benchmark_df
    )
    assert [row.leak.clean_text == row.text for row in result_df.collect()] == [
        True
    ] * len(EDGE_CASE_DOCS)


def test_contamination_report_matches_brute_force(spark, data_dir, given_docs):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in brute_force.leaks(
            given_docs, items
        )
    }
    assert {
        row[:6]
        for row in decontamination.contamination_report(spark, data_dir).collect()
    } == expected
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize(
    "operator", [personal_data.find_personal_data, licenses.scan_licenses]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
