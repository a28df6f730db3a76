"""Readers that parse CSV exports into numbered records of raw strings.

Spark's CSV source applies one column order to all files, has no record numbers, and reads a file with
quoted line breaks in a single task. Headers vary between exports and one file may hold most of the
data, so exports are read as text instead: regular files whole, large ones in blocks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions.csv_text import (
    split_fields,
    split_records,
    strip_carriage_return,
)
from flatstar.schemas import RAW_FIELDS
from flatstar.sources.blocks import (
    LONGEST_RECORD_BYTES,
    add_line_numbers,
    read_block_lines,
    parse_records_from_lines,
)
from flatstar.sources.paths import StoragePath, escape_glob

log = logging.getLogger(__name__)

# Larger files are read in blocks rather than by a single task.
WHOLE_FILE_BYTES = LONGEST_RECORD_BYTES
# If the average file size is below this, records are repartitioned in consecutive chunks to a target partition size.
SMALL_FILE_BYTES = 2**20
RECORDS_PER_CHUNK = 256
TASK_BYTES = 32 * 2**20
# File extensions that Spark's text source treats as compressed.
COMPRESSED = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

# Replaces the file path in the `delivery` column with the file's metadata.
MetadataTransform = Callable[[DataFrame], DataFrame]


def read_exports(
    spark: SparkSession,
    source: str | list[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    describe: MetadataTransform = lambda df: df,
) -> DataFrame:
    """Read CSV records from `source`: a file, a directory (read recursively) or a list of files.

    Returns `delivery` (the file path), `record_no` (the header is 1) and the export fields as strings,
    resolved using each file's own header. Empty or missing fields are null. Files may be compressed.
    """
    files = _SourceFiles(spark, source, whole_file_bytes)
    records_df = files.evened_out(
        _parse_records_from_contents(describe(files.contents)), "record_no"
    )
    if files.block_lines is not None:
        records_df = records_df.unionByName(
            describe(parse_records_from_lines(files.block_lines, _get_field_positions))
        )
    return _extract_fields(records_df)


def read_contents(
    files_df: DataFrame, whole_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Parse CSV files stored in the `content` column, as `read_exports` does. Other columns are preserved.

    Records from large files are rebalanced across partitions before their fields are parsed.
    """
    is_large = F.octet_length("content") > whole_file_bytes
    rebalanced_df = _parse_records_from_contents(files_df.where(is_large)).hint(
        "rebalance"
    )
    return _extract_fields(
        _parse_records_from_contents(files_df.where(~is_large)).unionByName(
            rebalanced_df
        )
    )


def read_export_lines(
    spark: SparkSession,
    source: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    describe: MetadataTransform = lambda df: df,
) -> DataFrame:
    """Return `delivery`, a 1-based `line_no` and `line` for non-empty lines after line 1, ignoring CSV quoting."""
    files = _SourceFiles(spark, source, whole_file_bytes)
    lines_df = describe(files.contents).select(
        "*", F.posexplode(F.split("content", "\n")).alias("line_no", "line")
    )
    lines_df = files.evened_out(
        lines_df.drop("content").withColumn("line_no", F.col("line_no") + 1), "line_no"
    )
    if files.block_lines is not None:
        lines_df = lines_df.unionByName(describe(add_line_numbers(files.block_lines)))
    data_lines_df = lines_df.where(
        (F.col("line_no") > 1) & ~F.col("line").isin("", "\r")
    )
    return data_lines_df.withColumn("line", strip_carriage_return(F.col("line")))


def validate_source(spark: SparkSession, source: str) -> str:
    """Return `source`, or raise if it is missing or is a hidden file that Spark's readers would skip."""
    source_path = StoragePath(spark, source)
    if not source_path.exists():
        raise FileNotFoundError(f"no exports at {source}")
    if source_path.is_file() and str(source_path).rpartition("/")[2].startswith(
        ("_", ".")
    ):
        raise ValueError(
            f"{source} can't be read while its name starts with '_' or '.'"
        )
    return str(source)


def report_hidden_files(spark: SparkSession, source: str) -> None:
    """Log a warning for paths under `source` that Spark skips because their names start with `_` or `.`.

    Spark's own checksum files and success markers are excluded.
    """
    source_path, hidden_paths, prefix = StoragePath(spark, source), [], ""
    while source_path.count(f"{prefix}*"):
        # There may be one checksum file per export, so only fetch the names if other hidden paths exist.
        if source_path.count(f"{prefix}[_.]*") > source_path.count(
            f"{prefix}{{_SUCCESS,.*.crc}}"
        ):
            hidden_paths += [
                path
                for path in source_path.matching(f"{prefix}[_.]*")
                if not path.endswith(("/_SUCCESS", ".crc"))
            ]
        prefix += "[^_.]*/"
    if hidden_paths:
        log.warning(
            "%d skipped, as their names start with '_' or '.': %s",
            len(hidden_paths),
            ", ".join(hidden_paths),
        )


class _SourceFiles:
    """Source files: uncompressed files up to `max_bytes` are read whole as `contents`, the rest as `block_lines`."""

    def __init__(self, spark: SparkSession, source: str | list[str], max_bytes: int):
        if not isinstance(source, list):
            source = [validate_source(spark, source)]
            report_hidden_files(spark, *source)
        paths = [escape_glob(path) for path in source]
        files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        can_read_whole = (F.col("_metadata.file_size") <= max_bytes) & ~F.col(
            "_metadata.file_name"
        ).rlike(COMPRESSED)
        self.contents = files_df.where(
            can_read_whole & (F.col("length") <= max_bytes)
        ).select(
            F.col("_metadata.file_path").alias("delivery"),
            F.col("content").cast("string"),
        )
        parallelism = spark.sparkContext.defaultParallelism
        sizes_df = files_df.select(
            F.when(can_read_whole, F.col("length")).alias("size")
        ).coalesce(parallelism)
        total_bytes, has_small_files, block_file_count = sizes_df.agg(
            F.sum("size"),
            F.avg("size") < SMALL_FILE_BYTES,
            F.count_if(F.col("size").isNull()),
        ).first()
        self.block_lines = (
            read_block_lines(spark, paths, ~can_read_whole)
            if block_file_count
            else None
        )
        self._tasks = (
            max(parallelism, total_bytes // TASK_BYTES) if has_small_files else None
        )

    def evened_out(self, df: DataFrame, position_col: str) -> DataFrame:
        """Repartition `df` evenly if the source files are small. `position_col` numbers the rows within each file.

        Spark packs a few dozen small files into each task in size order, which causes heavily skewed tasks
        and tiny output files.
        """
        if self._tasks is None:
            return df
        return df.repartition(
            self._tasks, "delivery", F.floor(F.col(position_col) / RECORDS_PER_CHUNK)
        )


def _parse_records_from_contents(files_df: DataFrame) -> DataFrame:
    """Explode each file's `content` into rows with `record_no`, `record` and the header's `layout`."""
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    return (
        files_df.select(
            *passthrough_cols, split_records(F.col("content")).alias("records")
        )
        .withColumn("layout", _get_field_positions(F.get("records", 0)))
        # With plain posexplode, Spark would infer a filter that splits every file a second time.
        .select(
            *passthrough_cols,
            "layout",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .where(F.col("index") > 0)
        .select(
            *passthrough_cols,
            (F.col("index") + 1).cast("bigint").alias("record_no"),
            "record",
            "layout",
        )
    )


def _extract_fields(records_df: DataFrame) -> DataFrame:
    """Replace `record` and `layout` with one string column per export field."""
    passthrough_cols = [
        name for name in records_df.columns if name not in ("record", "layout")
    ]
    fields = [
        F.nullif(F.get("fields", F.get("layout", index)), F.lit("")).alias(name)
        for index, name in enumerate(RAW_FIELDS)
    ]
    return records_df.withColumn("fields", split_fields(F.col("record"))).select(
        *passthrough_cols, *fields
    )


def _get_field_positions(header: Column) -> Column:
    """Return the index of each export field's last occurrence in the header, or null if it is missing."""
    header_names = split_fields(header)

    def find_last_index(field: Column) -> Column:
        return F.array_max(
            F.transform(header_names, lambda name, index: F.when(name == field, index))
        )

    return F.transform(F.lit(list(RAW_FIELDS)), find_last_index)
