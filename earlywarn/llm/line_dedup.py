"""Deduplicate lines, paragraphs or sentences across a corpus by content digest, keeping the first occurrence.

Only each document's distinct digests are shuffled by content. The first document for a digest is found with a min
aggregate, which Spark combines map-side, so even a line shared by a third of all documents does not overload one task.
Each document is joined back to a single array listing the units it shares with other documents. Offsets and duplicate
runs are then computed locally from its text.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from earlywarn.llm.words import NOT_ALPHANUMERIC, text_slices
from earlywarn.storage import ddl_to_arrow_schema, checkpoint

# Delimiter for each unit type. A delimiter belongs to the preceding unit and is removed with it.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n(?:[ \t\r]*+\n)++"),
    "line": re.compile(r"\n"),
    # Split on newlines, and after any sentence of at least 32 characters followed by at least 32 more. Boundaries
    # depend only on local context, so a passage pasted mid-line splits into the same units wherever it appears.
    "sentence": re.compile(r"[.!?\n](?:(?<=\n)|(?<=[^.!?\n]{32}.)\x20++(?=[^\n]{32}))"),
}

# Boundary of each individual sentence within a "sentence" unit, regardless of length.
SENTENCE_END = re.compile(r"[.!?]\x20++(?=[^\n])")

# Punctuation that affects meaning: operators, and punctuation in numbers and comparisons such as "1.5" and "!=".
OPERATORS = b"$%&*+-/<=>^|~"
SIGNIFICANT_PUNCTUATION = re.compile(rb"[.,:!](?=[0-9=])")
SEPARATOR_TO_SPACE_TABLE = bytes(
    32 if byte in NOT_ALPHANUMERIC and byte not in OPERATORS else byte
    for byte in range(256)
)

# The high and low 64 bits of each distinct digest in a document, and how often it occurs as a standalone short unit.
DIGEST_SCHEMA = """key struct<doc_id: bigint, tie: bigint>, rank double,
    high array<bigint>, low array<bigint>, short array<int>"""
RESULT_SCHEMA = """doc_id bigint, text string, removed array<struct<start: int, end: int, kept_in: bigint>>,
    n_spared bigint, copies bigint"""

# (start, end, content): code point offsets with an exclusive end, and the normalized bytes used for comparison.
Span = tuple[int, int, bytes]


@dataclass(frozen=True)
class _DedupConfig:
    unit: str
    min_bytes: int
    frequent_in_corpus: int
    frequent_in_document: int


class _Duplicate(NamedTuple):
    span: Span
    is_whole: bool
    kept_in: int | None
    kept_here: bool


def deduplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_bytes: int = 20,
    rank: Column | None = None,
    frequent_in_corpus: int = 10,
    frequent_in_document: int = 3,
) -> DataFrame:
    """Keep the first occurrence of each ``unit`` in ``docs`` (``doc_id``, ``text``) and remove its duplicates.

    Units are compared by their words after NFKC normalization and case folding. ASCII punctuation is ignored, except
    for operators and punctuation inside numbers. Units without a letter or digit are always kept. Occurrences are
    ordered by the numeric ``rank`` (e.g. source priority), then by ``doc_id``, nulls last, then by offset in the text.

    Short replies can repeat by chance, so a duplicate with fewer than ``min_bytes`` alphanumeric bytes is removed only
    if it occurs at least ``frequent_in_corpus`` times in the corpus or ``frequent_in_document`` times in its document,
    or is part of a run of duplicates that totals ``min_bytes`` or covers the whole text. Set ``min_bytes`` to 0 to
    remove every duplicate.

    A "sentence" unit may span several sentences when some are short. Each sentence is also compared individually, so
    adjacent new text does not mask a duplicate. Frequency alone does not remove these, since "Dr." also counts as one.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed`` and ``n_spared``, the number of short
    duplicates retained. ``removed`` lists each span's code point offsets in the original text (``end`` is exclusive)
    and ``kept_in``, the document with the first occurrence. Adjacent spans with the same ``kept_in`` are merged.

    Null texts stay null, very long texts are compared in full, and empty input returns no rows. Different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    rule = _DedupConfig(unit, min_bytes, frequent_in_corpus, frequent_in_document)
    texts = _distinct_documents(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            coalesce(
                (lit(0) if rank is None else rank).cast("double"), lit(float("inf"))
            ).alias("rank"),
            make_valid_utf8("text").alias("text"),
        )
    )
    digests = checkpoint(
        texts.mapInArrow(
            partial(_digest_units, ddl_to_arrow_schema(DIGEST_SCHEMA), rule),
            DIGEST_SCHEMA,
        )
    )
    exploded_units = posexplode(arrays_zip("high", "low", "short")).alias(
        "number", "unit"
    )
    units = digests.select("key", "rank", exploded_units).select(
        "key", "rank", "number", "unit.*"
    )

    # Checkpoint so both join inputs are plain shuffles, which lets AQE split partitions skewed by a frequent digest.
    shared_digests = checkpoint(
        units.groupBy("high", "low")
        .agg(
            F.min(struct("rank", isnull("key.doc_id"), "key"))["key"].alias("keeper"),
            (F.sum("short") >= frequent_in_corpus).alias("frequent"),
            F.count("*").alias("holders"),
        )
        .where(col("holders") > 1)
        .drop("holders")
    )
    kept_here = (col("key") == col("keeper")).alias("kept_here")
    shared_by_doc = (
        units.join(shared_digests, ["high", "low"])
        .groupBy("key")
        .agg(
            collect_list(
                struct("number", "keeper.doc_id", kept_here, "frequent")
            ).alias("shared")
        )
    )
    return (
        texts.join(shared_by_doc, "key", "left")
        .mapInArrow(
            partial(_deduplicate_batches, ddl_to_arrow_schema(RESULT_SCHEMA), rule),
            RESULT_SCHEMA,
        )
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document with the original offsets of its removed spans.

    Long lines are split into sentences, since copied passages often start and end mid-line. ``longest_cut``
    distinguishes such passages from single lines of boilerplate.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lengths = transform("removed", lambda span: (span.end - span.start).cast("long"))
    return deduplicate_units(docs, unit="sentence").select(
        "doc_id",
        size("removed").cast("long").alias("n_cuts"),
        aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        ).alias("n_removed_chars"),
        zeroifnull(array_max(lengths)).alias("longest_cut"),
        array_join(
            transform("removed", lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias("removed"),
        "text",
        "n_spared",
    )


def _distinct_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``key`` with its number of ``copies``. Unique ids need no text hash, and shuffle better."""
    if docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        docs = docs.withColumn("copies", lit(1).cast("long"))
        tiebreaker = lit(0).cast("long")
    else:
        docs = docs.groupBy("doc_id", "text").agg(
            F.min("rank").alias("rank"), F.count("*").alias("copies")
        )
        tiebreaker = xxhash64("text")
    return docs.select(
        struct("doc_id", tiebreaker.alias("tie")).alias("key"), "rank", "text", "copies"
    )


def _normalize_text(text: str) -> bytes:
    """Return the normalized words joined by single spaces, or empty bytes if the text has no letters or digits."""
    folded = unicodedata.normalize("NFKC", text).casefold().encode()
    # Escape significant punctuation as 0xFF (unused in UTF-8) followed by its code + 128, so it survives translate().
    escaped = SIGNIFICANT_PUNCTUATION.sub(
        lambda match: b"\xff" + bytes([128 + match[0][0]]), folded
    )
    return (
        b" ".join(escaped.translate(SEPARATOR_TO_SPACE_TABLE).split())
        if folded.strip(NOT_ALPHANUMERIC)
        else b""
    )


def _count_alphanumeric_bytes(content: bytes) -> int:
    """Count the bytes in letters and digits, excluding escaped punctuation."""
    return len(content.translate(None, NOT_ALPHANUMERIC)) - 2 * content.count(b"\xff")


def _split_units(text: str, rule: _DedupConfig) -> list[tuple[Span, Sequence[Span]]]:
    """Split text into non-empty normalized units, each paired with its sentences if it has more than one."""
    ends = [match.end() for match in UNIT_DELIMITERS[rule.unit].finditer(text)]
    units = []
    for start, end in zip([0, *ends], [*ends, len(text)]):
        splits = (
            [match.end() for match in SENTENCE_END.finditer(text, start, end)]
            if rule.unit == "sentence"
            else []
        )
        spans = [
            (a, b, content)
            for a, b in zip([start, *splits], [*splits, end])
            if (content := _normalize_text(text[a:b]))
        ]
        if len(spans) > 1:
            units.append(((start, end, b" ".join(span[2] for span in spans)), spans))
        elif spans:
            units.append(((start, end, spans[0][2]), ()))
    return units


def _count_short_units(
    units: Iterable[tuple[Span, Sequence[Span]]], rule: _DedupConfig
) -> dict[bytes, int]:
    """Count how often each distinct content occurs as a standalone short unit. Insertion order defines its index."""
    counts: dict[bytes, int] = {}
    for (_, _, content), sentences in units:
        counts[content] = counts.get(content, 0) + (
            _count_alphanumeric_bytes(content) < rule.min_bytes
        )
        for sentence in sentences:
            counts.setdefault(sentence[2], 0)
    return counts


def _digest_units(
    schema: pa.Schema, rule: _DedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        counts_by_doc = [
            _count_short_units(_split_units(text or "", rule), rule)
            for text in batch["text"].to_pylist()
        ]
        digests = b"".join(
            xxhash.xxh3_128_digest(content)
            for counts in counts_by_doc
            for content in counts
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        short_counts = np.array(
            [count for counts in counts_by_doc for count in counts.values()], np.int32
        )
        offsets = np.cumsum([0, *map(len, counts_by_doc)], dtype=np.int32)
        list_cols = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (high, low, short_counts)
        ]
        yield pa.record_batch([batch["key"], batch["rank"], *list_cols], schema=schema)


def _find_duplicate_runs(
    units: Iterable[tuple[Span, Sequence[Span]]],
    cross_doc_dups: dict[bytes, int | None],
    doc_id: int | None,
) -> list[list[_Duplicate]]:
    """Group a document's consecutive duplicates into runs. A duplicate unit subsumes the sentences it contains.

    Runs continue across blank lines, unless those separate a cross-document duplicate from a within-document one.
    """
    runs, seen = [[]], set(cross_doc_dups)
    for unit, sentences in units:
        is_whole = unit[2] in seen or not sentences
        for span in [unit] if is_whole else sentences:
            start, _, content = span
            kept_here = content not in cross_doc_dups
            previous = runs[-1][-1] if runs[-1] else None
            if previous and (
                content not in seen
                or (kept_here != previous.kept_here and start != previous.span[1])
            ):
                runs.append([])
            if content in seen:
                runs[-1].append(
                    _Duplicate(
                        span, is_whole, cross_doc_dups.get(content, doc_id), kept_here
                    )
                )
            seen.add(content)
        seen.update([unit[2], *(sentence[2] for sentence in sentences)])
    return runs


def _deduplicate_document(
    row: dict[str, Any], shared_units: Iterable[tuple], rule: _DedupConfig
) -> dict[str, Any]:
    """Deduplicate one document using corpus-level metadata for its shared units, and return its result row."""
    text, doc_id = row["text"], row["key"]["doc_id"]
    units = _split_units(text or "", rule)
    short_counts = _count_short_units(units, rule)
    contents, cross_doc_dups = list(short_counts), {}
    frequent = {
        content
        for content, count in short_counts.items()
        if count >= rule.frequent_in_corpus
    }
    for index, kept_in, kept_here, is_frequent in shared_units:
        if not kept_here:
            cross_doc_dups[contents[index]] = kept_in
        if is_frequent:
            frequent.add(contents[index])

    runs = _find_duplicate_runs(units, cross_doc_dups, doc_id)
    dup_counts = Counter(dup.span[2] for run in runs for dup in run if dup.is_whole)
    frequent |= {
        key
        for key, n in dup_counts.items()
        if n + (key not in cross_doc_dups) >= rule.frequent_in_document
    }
    min_run_bytes = min(
        rule.min_bytes,
        sum(_count_alphanumeric_bytes(unit[2]) for unit, _ in units[: rule.min_bytes]),
    )

    removed, n_retained = [], 0
    for run in runs:
        is_copied = (
            sum(_count_alphanumeric_bytes(dup.span[2]) for dup in run) >= min_run_bytes
        )
        for (start, end, content), is_whole, kept_in, _ in run:
            if not is_copied and not (is_whole and content in frequent):
                n_retained += 1
            elif removed and (removed[-1]["end"], removed[-1]["kept_in"]) == (
                start,
                kept_in,
            ):
                removed[-1]["end"] = end
            else:
                removed.append({"start": start, "end": end, "kept_in": kept_in})
    retained_ranges = zip(
        [0, *(span["end"] for span in removed)],
        [*(span["start"] for span in removed), None],
    )
    remaining = text and "".join(text[start:end] for start, end in retained_ranges)
    return {
        "doc_id": doc_id,
        "text": remaining,
        "removed": removed,
        "n_spared": n_retained,
        "copies": row["copies"],
    }


def _deduplicate_batches(
    schema: pa.Schema, rule: _DedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        results = []
        for row, shared_list in zip(
            batch.select(["key", "text", "copies"]).to_pylist(), batch["shared"]
        ):
            shared = (
                zip(*(field.to_pylist() for field in shared_list.values.flatten()))
                if shared_list.is_valid
                else ()
            )
            results.append(_deduplicate_document(row, shared, rule))
        yield pa.RecordBatch.from_pylist(results, schema)
