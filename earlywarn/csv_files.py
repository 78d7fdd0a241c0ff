"""Read, validate and write folders of CSV files, with one series per file.

Spark's CSV reader applies one schema to all files. These files each have their own, so they are read as text and fields
are resolved by name against each file's header. Large files are still split across tasks, and a malformed line or file
never fails the read.

A folder contains either plain files, or one Spark-style ``file_name=...`` partition of ordered part files per file.
"""

import io
import string
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring_index,
    try_element_at,
    try_url_decode,
    url_encode,
    when,
)

from earlywarn import storage
from earlywarn.config import (
    ALL_METRICS,
    DEFAULTS,
    EXTRA_METRICS,
    FLEET_CSV_SCHEMA,
    HOST_READINGS_SCHEMA,
    METRIC_CSV_SCHEMA,
    PRIMARY_METRIC,
    TOTAL,
    Settings,
)
from earlywarn.expressions import finite_or_null
from earlywarn.labels import analyze_incidents
from earlywarn.scaling import is_broadcastable, join_lookup, compute_salt
from earlywarn.storage import (
    checkpoint,
    current_path,
    next_version,
    replace_table,
    new_scratch_path,
    create_small_dataframe,
)
from earlywarn.timeline import Timeline, nullify_non_finite

SUFFIX = ".csv"
TIME_FIELD = "timestamp"

# Required header fields. Files missing any of them are skipped.
METRIC_FIELDS = (TIME_FIELD, PRIMARY_METRIC)
FLEET_FIELDS = (TIME_FIELD, PRIMARY_METRIC, "label")

# Spark's readers skip file names starting with an underscore or a dot. Tasks read those files in splits of this size.
HIDDEN_SPLIT_BYTES = 16 * 2**20
LISTING_SCHEMA = "source string, size bigint"

_SPLIT_KEYS = ["source", "offset"]

_EXPORT_OPTIONS = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}"?[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def read_metric_files(spark: SparkSession, folder: str) -> Timeline:
    """Read each file with timestamp and value fields as a series keyed by file name, sorted by time and then line."""
    return _read_series(read_folder_lines(spark, folder), METRIC_FIELDS, ["ts"])


def read_fleet_files(spark: SparkSession, folder: str) -> Timeline:
    """Read each file with timestamp, value and ``label`` fields as a series keyed by file name, in line order."""
    return _read_series(read_folder_lines(spark, folder), FLEET_FIELDS, [])


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files in a folder, including hidden files, in the ``csv_lines`` format."""
    lines_df = csv_lines(spark.read.text(folder, lineSep="\n"))
    hidden_files = list_hidden_files(spark, folder)
    return (
        lines_df.union(
            read_listed_files(
                create_small_dataframe(spark, hidden_files.items(), LISTING_SCHEMA)
            )
        )
        if hidden_files
        else lines_df
    )


def csv_lines(text_df: DataFrame) -> DataFrame:
    """Select the lines of CSV files, with each line's URL-encoded file name and input split."""
    return text_df.select(
        _encoded_name(text_df).alias("encoded_name"),
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("offset"),
        rtrim("value", lit("\r")).alias("line"),
    ).where(col("encoded_name").endswith(SUFFIX))


def list_hidden_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a mapping of URI to size for the folder's CSV files that Spark's readers skip."""
    return storage.get_file_sizes(spark, folder, f"{{[_.]*,}}{SUFFIX}")


def read_listed_files(files_df: DataFrame) -> DataFrame:
    """Read the files in a batch or streaming ``LISTING_SCHEMA`` DataFrame in the ``csv_lines`` format.

    Each task opens its own splits, so Arrow must support the file system: a mounted folder, HDFS, S3, GCS or Azure.
    """
    split_bytes = HIDDEN_SPLIT_BYTES
    num_partitions = int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, start in sorted(
            tuple(split.values()) for batch in batches for split in batch.to_pylist()
        ):
            lines = pa.array(_read_split_lines(source, start, split_bytes), pa.binary())
            yield pa.record_batch(
                [*(pa.repeat(key, len(lines)) for key in (source, start)), lines],
                [*_SPLIT_KEYS, "line"],
            )

    offset = explode(sequence(lit(0), col("size"), lit(split_bytes))).alias("offset")
    return (
        files_df.select("source", offset)
        .repartition(num_partitions, *_SPLIT_KEYS)
        .mapInArrow(read_splits, "source string, offset bigint, line binary")
        .select(
            substring_index("source", "/", -1).alias("encoded_name"),
            *_SPLIT_KEYS,
            rtrim(col("line").cast("string"), lit("\r")).alias("line"),
        )
    )


def _read_split_lines(uri: str, offset: int, size: int) -> list[bytes]:
    """Read the lines that start in the ``size`` bytes from ``offset``, stripping line feeds and any byte order mark."""
    filesystem, path = FileSystem.from_uri(quote(uri, safe=string.punctuation))
    with io.BufferedReader(filesystem.open_input_file(path)) as file:
        if offset:
            file.seek(offset - 1)
            file.readline()
        content = file.read(max(offset + size - file.tell(), 0))
        if content and not content.endswith(b"\n"):
            content += file.readline()
    content = (
        content if offset else content.removeprefix("\N{BYTE ORDER MARK}".encode())
    )
    return content.removesuffix(b"\n").split(b"\n") if content else []


def parse_valid_rows(lines_df: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Parse valid ``read_folder_lines`` lines into unordered typed rows, with the file name as ``series_id``."""
    return _parse_and_filter_lines(
        lines_df, _get_split_layouts(lines_df, required_fields), required_fields
    ).drop("split_no", "ordinal")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as ``file_name``, ``line_no`` and ``line`` rows. Each non-CSV file yields one empty line."""
    lines_df = read_folder_lines(spark, folder).withColumnRenamed(
        "encoded_name", "series_id"
    )
    ordered_df = Timeline.of(_with_ordinal(lines_df), [*_SPLIT_KEYS, "ordinal"]).rows
    files_df = spark.read.format("binaryFile").load(folder)
    non_csv_df = (
        files_df.select(_encoded_name(files_df).alias("name"))
        .where(~col("name").endswith(SUFFIX))
        .distinct()
    )
    return ordered_df.select(
        _decode_file_name("series_id").alias("file_name"),
        (col("idx") + 1).alias("line_no"),
        "line",
    ).union(non_csv_df.select(_decode_file_name("name"), lit(1), lit("")))


def write_lines_as_files(lines_df: DataFrame, folder: str) -> None:
    """Restore archived ``file_name``, ``line_no`` and ``line`` rows as files, which must not already exist.

    A large file is written by several tasks as ordered part files. A file with a missing header gets an empty one, so
    its first data line is not treated as the header.
    """
    missing_header_df = (
        lines_df.groupBy("file_name")
        .agg(F.min("line_no").alias("first"))
        .where(col("first") > 1)
    )
    all_lines_df = lines_df.select("file_name", "line_no", "line").union(
        missing_header_df.select("file_name", lit(1), lit(""))
    )
    (
        all_lines_df.withColumn("file_name", _encode_file_name("file_name"))
        .repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name")
        .text(folder, lineSep="\n")
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate metric file lines from ``read_numbered_lines``, adding ``verdict`` and ``complete`` columns.

    All lines of an invalid file are marked 'not csv' or 'bad header'. Other lines are 'header', 'empty', 'bad width',
    'bad time' or 'accepted'. An accepted line is complete if it has a numeric value for every metric in the header.
    """
    headers_df = lines_df.where(col("line_no") == 1).withColumn(
        "fields", split_fields(col("line"))
    )
    layouts_df = headers_df.select(
        "file_name",
        *(expr.alias(name) for name, expr in _header_layout(col("fields")).items()),
    )
    typed_df = _with_typed_columns(
        join_lookup(lines_df, layouts_df, "file_name", compute_salt("line_no")),
        METRIC_FIELDS,
    )
    verdict = (
        when(~col("file_name").endswith(SUFFIX), "not csv")
        .when(~_has_required_fields(METRIC_FIELDS), "bad header")
        .when(col("line_no") == 1, "header")
        .when(col("line") == "", "empty")
        .when(~col("fits"), "bad width")
        .when(isnull("ts"), "bad time")
        .otherwise("accepted")
    )
    is_complete = col("verdict") == "accepted"
    for metric in ALL_METRICS:
        is_complete &= isnull(f"at_{metric}") | isnotnull(metric)
    return typed_df.withColumn("verdict", verdict).select(
        *lines_df.columns, "verdict", is_complete.alias("complete")
    )


def summarize_validation(
    validated_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate ``validate_lines`` output to a ``status`` per file, with line counts by verdict for readable files."""
    verdict = col("verdict")
    file_error = when(bool_or(verdict == "not csv"), "not csv").when(
        bool_or(verdict == "bad header"), "bad header"
    )
    counts = {
        "empty_lines": count_if(verdict == "empty"),
        "bad_width": count_if(verdict == "bad width"),
        "bad_time": count_if(verdict == "bad time"),
        "accepted": count_if(verdict == "accepted"),
        "complete": count_if("complete"),
    }
    is_too_short = counts["complete"] < settings.features.lookback + settings.horizon
    return validated_df.groupBy("file_name").agg(
        file_error.when(is_too_short, "too short").otherwise("ok").alias("status"),
        *(
            when(file_error.isNull(), count).alias(name)
            for name, count in counts.items()
        ),
    )


def _read_series(
    lines_df: DataFrame, required_fields: Sequence[str], order_cols: Sequence[str]
) -> Timeline:
    splits_df = _get_split_layouts(lines_df, required_fields)
    line_counts_df = splits_df.groupBy("series_id").agg(F.sum("lines").alias("count"))
    timeline = Timeline.of(
        _parse_and_filter_lines(lines_df, splits_df, required_fields),
        [*order_cols, "split_no", "ordinal"],
        line_counts_df,
    )
    return timeline.drop("split_no", "ordinal")


def _get_split_layouts(
    lines_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Return one row per input split with its file's header layout, skipping files that lack a required field."""
    # A valid header must contain the timestamp field, so skip tokenizing lines that do not.
    fields = when(col("line").contains(TIME_FIELD), split_fields(col("line")))
    layout = _header_layout(col("fields"))
    file_window = Window.partitionBy("encoded_name").orderBy(*_SPLIT_KEYS)
    return checkpoint(
        _with_ordinal(lines_df)
        .withColumn("fields", fields)
        .groupBy("encoded_name", *_SPLIT_KEYS)
        .agg(
            F.count("*").alias("lines"),
            *(min_by(expr, "ordinal").alias(name) for name, expr in layout.items()),
        )
        .withColumns({name: first(name).over(file_window) for name in layout})
        .withColumn("split_no", row_number().over(file_window))
        .where(_has_required_fields(required_fields))
        .withColumn("series_id", _decode_file_name("encoded_name"))
        .drop("encoded_name")
    )


def _parse_and_filter_lines(
    lines_df: DataFrame, splits_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    # Join on the split, not the file, to cap rows per join key at one split. Headers are dropped as invalid timestamps.
    joined_df = _with_ordinal(lines_df).join(
        broadcast(splits_df) if is_broadcastable(splits_df) else splits_df, _SPLIT_KEYS
    )
    has_metric_cols = [
        isnotnull(f"at_{metric}").alias(f"has_{metric}") for metric in EXTRA_METRICS
    ]
    label_cols = ["label"] if "label" in required_fields else []
    return (
        _with_typed_columns(joined_df, required_fields)
        .where(col("fits") & isnotnull("ts"))
        .select(
            "series_id",
            "split_no",
            "ordinal",
            "ts",
            *ALL_METRICS,
            *label_cols,
            *has_metric_cols,
        )
    )


def _header_layout(header: Column) -> dict[str, Column]:
    positions = {
        f"at_{name}": field_position(header, name)
        for name in (*FLEET_FIELDS, *EXTRA_METRICS)
    }
    return {"width": array_size(header), **positions}


def _has_required_fields(required_fields: Sequence[str]) -> Column:
    return least(*(isnotnull(f"at_{name}") for name in required_fields))


def _with_typed_columns(
    lines_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Add ``fits`` (field count matches the header), ``ts`` and numeric columns to lines joined with their layout."""
    field_names = dict.fromkeys((*required_fields, *ALL_METRICS))
    text_cols = {
        f"{name}_text": unquote(try_element_at("fields", f"at_{name}"))
        for name in field_names
    }
    typed_cols = [
        (array_size("fields") == col("width")).alias("fits"),
        parse_timestamp(col(f"{TIME_FIELD}_text")).alias("ts"),
        *(parse_number(col(f"{metric}_text")).alias(metric) for metric in ALL_METRICS),
    ]
    if "label" in required_fields:
        typed_cols.append(parse_label(col("label_text")).alias("label"))
    # Inlining the values from an array blocks predicate pushdown, which would parse each line a second time.
    tokenized_df = lines_df.withColumn("fields", split_fields(col("line")))
    return tokenized_df.withColumns(text_cols).select(
        *lines_df.columns, inline(array(struct(*typed_cols)))
    )


def _with_ordinal(lines_df: DataFrame) -> DataFrame:
    """Add an ``ordinal`` column that increases monotonically within each input split."""
    return lines_df.withColumn("ordinal", monotonically_increasing_id())


def _encoded_name(files_df: DataFrame) -> Column:
    return col(
        "file_name" if "file_name" in files_df.columns else "_metadata.file_name"
    ).cast("string")


def _encode_file_name(name_col: str) -> Column:
    """URL-encode a file name as portable ASCII. If the result would be too long, escape only percent signs."""
    encoded = replace(url_encode(name_col), lit("+"), lit("%20"))
    return when(length(encoded) <= 140, encoded).otherwise(
        replace(name_col, lit("%"), lit("%25"))
    )


def _decode_file_name(encoded_col: str) -> Column:
    return coalesce(
        try_url_decode(replace(encoded_col, lit("+"), lit("%2B"))), encoded_col
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. An unterminated quoted field extends to the end of the line."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",", -1)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def field_position(fields: Column, name: str) -> Column:
    """Return the 1-based position of the first field equal to ``name``, quoted or unquoted, or null if absent."""
    return least(
        *(
            nullifzero(array_position(fields, variant))
            for variant in (name, f'"{name}"')
        )
    ).cast("int")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces. Return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, allowing ``T`` as the separator. Return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_label(text: Column) -> Column:
    """Parse a binary label. Return null unless the value is numerically equal to 0 or 1."""
    number = parse_number(text)
    return when(number == 0, 0).when(number == 1, 1)


def validate_files(
    lines_df: DataFrame, quarantine_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate numbered metric file lines, quarantine rejected lines with a reason, and return a per-file summary."""
    validated_df = validate_lines(lines_df)
    rejected_df = validated_df.where(
        col("verdict").isin("bad header", "bad width", "bad time")
    )
    quarantine_df = rejected_df.select(
        "file_name", "line_no", "line", col("verdict").alias("reason")
    )
    replace_table(quarantine_df, quarantine_path)
    return summarize_validation(validated_df, settings)


def profile_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``n_rows``, ``incidents`` and ``rate_pct`` per labelled file, plus a ``TOTAL`` rollup row."""
    labelled_df = parse_valid_rows(read_folder_lines(spark, folder), FLEET_FIELDS)
    return (
        labelled_df.groupBy(col("series_id").alias("file_name"))
        .agg(F.count("*").alias("rows"), count_if(col("label") == 1).alias("marked"))
        .rollup("file_name")
        .agg(F.sum("rows").alias("n_rows"), F.sum("marked").alias("incidents"))
        .withColumn("rate_pct", 100 * col("incidents") / col("n_rows"))
        .fillna(TOTAL, "file_name")
    )


def export_series(readings_df: DataFrame, path: str) -> None:
    """Export readings as CSV, partitioned by series and sorted by time. Missing metrics become empty fields.

    A long series is written by several tasks as part files ordered by name. A series ID may be too long or otherwise
    invalid as a folder name, so partition names are sanitized and a separate index maps them to the original IDs.
    """
    export_df = (
        nullify_non_finite(readings_df)
        .withColumns(
            {
                metric: lit(None).cast("double")
                for metric in ALL_METRICS
                if metric not in readings_df.columns
            }
        )
        .withColumn("tiebreak", spark_partition_id())
        .repartitionByRange("series_id", "ts", "reading_id", "tiebreak")
        .withColumn("series", _folder_name())
        .sortWithinPartitions("series", "ts", "reading_id")
        .select("series", col("ts").alias(TIME_FIELD), *ALL_METRICS)
    )
    with next_version(readings_df.sparkSession, path) as folder:
        export_df.write.partitionBy("series").options(**_EXPORT_OPTIONS).csv(
            f"{folder}/csv"
        )
        readings_df.select("series_id").distinct().withColumn(
            "series", _folder_name()
        ).write.parquet(f"{folder}/index")


def read_exported_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export version, returning the original ``series_id``, ``ts`` and metrics."""
    folder = current_path(spark, path)
    schema = f"{TIME_FIELD} timestamp_ntz, {', '.join(f'{metric} double' for metric in ALL_METRICS)}, series string"
    export_df = (
        spark.read.schema(schema).options(**_EXPORT_OPTIONS).csv(f"{folder}/csv")
    )
    index_df = spark.read.schema("series_id string, series string").parquet(
        f"{folder}/index"
    )
    joined_df = join_lookup(export_df, index_df, "series", compute_salt(TIME_FIELD))
    return joined_df.select("series_id", col(TIME_FIELD).alias("ts"), *ALL_METRICS)


def _folder_name() -> Column:
    sanitized_prefix = regexp_replace(left("series_id", lit(64)), r"[^\w.-]", "_")
    return concat_ws("-", sanitized_prefix, left(sha2("series_id", 256), lit(32)))


# Predefined queries over a directory of tables


def scan_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metric files with any column layout into typed rows, indexed in time order within each file."""
    lines_df = spark.read.schema(METRIC_CSV_SCHEMA).parquet(
        f"{data_dir}/metric_csv.parquet"
    )
    folder = new_scratch_path(spark, "files")
    write_lines_as_files(lines_df, folder)
    timeline = read_metric_files(spark, folder)
    return timeline.rows.select(
        col("series_id").alias("file_name"), "idx", "ts", *ALL_METRICS
    )


def scan_fleet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labelled files into typed rows, indexed in line order."""
    lines_df = spark.read.schema(FLEET_CSV_SCHEMA).parquet(
        f"{data_dir}/fleet_csv.parquet"
    )
    folder = new_scratch_path(spark, "files")
    write_lines_as_files(lines_df, folder)
    timeline = read_fleet_files(spark, folder)
    return timeline.rows.select(
        col("series_id").alias("file_name"), "idx", "ts", *ALL_METRICS, "label"
    )


def validate_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which metric files are valid for retraining, with counts of dropped lines by reason."""
    lines_df = spark.read.schema(METRIC_CSV_SCHEMA).parquet(
        f"{data_dir}/metric_csv.parquet"
    )
    return validate_files(lines_df, new_scratch_path(spark, "quarantine"))


def fleet_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incident rate for each labelled file and across all files."""
    lines_df = spark.read.schema(FLEET_CSV_SCHEMA).parquet(
        f"{data_dir}/fleet_csv.parquet"
    )
    folder = new_scratch_path(spark, "files")
    write_lines_as_files(lines_df, folder)
    return profile_labels(spark, folder)


def incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spikes and dips in each metric file, with their z-scores and the file's z-score threshold."""
    lines_df = spark.read.schema(METRIC_CSV_SCHEMA).parquet(
        f"{data_dir}/metric_csv.parquet"
    )
    folder = new_scratch_path(spark, "files")
    write_lines_as_files(lines_df, folder)
    timeline = read_metric_files(spark, folder)
    incidents_df = analyze_incidents(
        timeline.select("ts", "value"), new_scratch_path(spark, "first-incidents")
    )
    return incidents_df.select(
        col("series_id").alias("file_name"), "idx", "ts", "value", "z", "z_cut"
    )


def write_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three-metric feed as one CSV folder per host, then read back the exported rows."""
    readings_df = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    path = new_scratch_path(spark, "export")
    export_series(readings_df, path)
    return read_exported_series(spark, path)
