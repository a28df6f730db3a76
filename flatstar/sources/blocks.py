"""Parallel reading of large CSV files whose quoted fields may contain line breaks.

A task reading a block from the middle of a file can't know whether the block begins inside quotes,
so every block is scanned for both initial states. One summary row per block is then used to resolve
the actual quote state and the number of preceding records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError
from flatstar.functions.csv_text import ends_inside_quotes, strip_carriage_return
from flatstar.sources.scratch import materialize

# A longer record is assumed to have an unclosed quote, which would turn the rest of the file into one record.
LONGEST_RECORD_BYTES = 16 * 2**20
_BLOCK_KEY = ["delivery", "block"]


def read_block_lines(
    spark: SparkSession, paths: list[str], file_filter: Column
) -> DataFrame:
    """Read the lines of files matching `file_filter`, with their block's byte offset and an increasing `position`."""
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines_df.where(file_filter).select(
        F.col("_metadata.file_path").alias("delivery"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines within each file, returning `delivery`, a 1-based `line_no` and `line`."""
    line_offset = F.sum("count").over(
        Window.partitionBy("delivery").orderBy("block")
    ) - F.col("count")
    blocks_df = materialize(
        lines_df.groupBy(*_BLOCK_KEY).count().withColumn("lines_before", line_offset)
    )
    numbered_df = lines_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("position")),
    )
    line_no = F.col("lines_before") + F.col("place")
    return numbered_df.join(blocks_df, _BLOCK_KEY).select(
        "delivery", line_no.alias("line_no"), "line"
    )


def parse_records_from_lines(
    lines_df: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    """Return `delivery`, `record_no` and `record` for each data record, with `parse_header(header)` as `layout`."""
    scanned_df = materialize(_scan_quote_states(lines_df))
    blocks_df = materialize(_resolve_block_states(scanned_df))
    _validate_record_sizes(_assign_record_numbers(scanned_df, blocks_df))
    header_candidates_df = scanned_df.where(
        (F.col("records_if_outside") <= 1) | (F.col("records_if_inside") <= 1)
    )
    layouts_df = (
        _assemble_records(header_candidates_df, blocks_df)
        .where(F.col("record_no") == 1)
        .select("delivery", parse_header(F.col("record")).alias("layout"))
    )
    records_df = _assemble_records(
        scanned_df, materialize(blocks_df.join(layouts_df, "delivery")), "layout"
    )
    return records_df.where(F.col("record_no") > 1)


def _scan_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each line's quote state and running record count within its block, for both initial states."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = lines_df.withColumns(
        {
            "is_blank": F.col("line").isin("", "\r"),
            "opens": ends_inside_quotes(F.col("line"), begins_inside=False),
            "stays_open": ends_inside_quotes(F.col("line"), begins_inside=True),
        }
    )
    return _with_quote_state(flagged_df, block_window).withColumns(
        {
            f"records_if_{state}": F.count_if(
                ~F.col("is_blank") & ~F.col(f"quoted_if_{state}")
            ).over(running_window)
            for state in ("outside", "inside")
        }
    )


def _with_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether each text segment begins inside quotes, for both initial states of the first segment.

    If `opens` equals `stays_open`, a segment's end state is independent of its start state, so the toggle count
    resets there. Any other segment toggles the state if `opens` is true and preserves it otherwise.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_at_reset = F.when(F.col("opens") == F.col("stays_open"), F.col("toggles"))
    return (
        segments_df.withColumn("toggles", F.count_if("opens").over(preceding_window))
        .withColumn(
            "recent_toggles",
            F.col("toggles")
            - F.last(toggles_at_reset, ignorenulls=True).over(preceding_window),
        )
        .withColumn(
            "quoted_if_outside", F.coalesce("recent_toggles", "toggles") % 2 == 1
        )
        .withColumn(
            "quoted_if_inside",
            F.coalesce("recent_toggles", F.col("toggles") + 1) % 2 == 1,
        )
        .drop("toggles", "recent_toggles")
    )


def _resolve_block_states(scanned_df: DataFrame) -> DataFrame:
    """Compute `begins_inside` and `records_before` for each block. Files always begin outside quotes."""

    def block_ends_inside(initial_state: str) -> Column:
        line_ends_inside = F.when(
            F.col(f"quoted_if_{initial_state}"), F.col("stays_open")
        ).otherwise(F.col("opens"))
        return F.max_by(line_ends_inside, "position")

    file_window = Window.partitionBy("delivery").orderBy("block")
    summaries_df = scanned_df.groupBy(*_BLOCK_KEY).agg(
        block_ends_inside("outside").alias("opens"),
        block_ends_inside("inside").alias("stays_open"),
        F.max("records_if_outside").alias("records_if_outside"),
        F.max("records_if_inside").alias("records_if_inside"),
    )
    records_before = F.sum(_select_by_quote_state("records")).over(
        file_window
    ) - _select_by_quote_state("records")
    return (
        _with_quote_state(summaries_df, file_window)
        .withColumnRenamed("quoted_if_outside", "begins_inside")
        .select(*_BLOCK_KEY, "begins_inside", records_before.alias("records_before"))
    )


def _assign_record_numbers(scanned_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add `record_no` to each line, and an `is_part` flag for lines of multiline records."""
    return (
        scanned_df.join(blocks_df, _BLOCK_KEY)
        .withColumn(
            "record_no", F.col("records_before") + _select_by_quote_state("records")
        )
        .withColumn("is_part", _select_by_quote_state("quoted") | F.col("opens"))
    )


def _validate_record_sizes(lines_df: DataFrame) -> None:
    sizes_df = (
        lines_df.where("is_part")
        .groupBy("delivery", "record_no")
        .agg(F.sum(F.octet_length("line") + 1).alias("size"))
    )
    if oversized := sizes_df.where(F.col("size") > LONGEST_RECORD_BYTES + 1).first():
        raise DataQualityError(
            f"record {oversized.record_no} of {oversized.delivery} runs on for {oversized.size} bytes; is a quote unclosed?"
        )


def _assemble_records(
    scanned_df: DataFrame, blocks_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Assemble lines into numbered records. Only the lines of multiline records are shuffled."""
    lines_df = _assign_record_numbers(scanned_df, blocks_df)
    key_cols = ["delivery", "record_no", *passthrough_cols]
    single_line_df = lines_df.where(~F.col("is_part") & ~F.col("is_blank")).select(
        *key_cols, "line"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))[
        "line"
    ]
    multiline_df = (
        lines_df.where("is_part")
        .groupBy(*key_cols)
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    return single_line_df.unionByName(multiline_df).select(
        *key_cols, strip_carriage_return(F.col("line")).alias("record")
    )


def _select_by_quote_state(prefix: str) -> Column:
    if_inside = F.col(f"{prefix}_if_inside")
    if_outside = F.col(f"{prefix}_if_outside")
    return F.when(F.col("begins_inside"), if_inside).otherwise(if_outside)
