"""Readers for offer deliveries that assign each record a deterministic ID.

Each record has its `delivery` name, the delivery timestamp as `loaded_at`, and a `row_id` derived from its file
number and its position in the file. None of these depends on Spark's partitioning, so a review that references
a `row_id` still points to the same offer after the same deliveries are re-ingested.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.operators.numbering import number_rows
from flatstar.schemas import RAW_FIELDS, RAW_OFFERS
from flatstar.sources.exports import validate_source, read_export_lines, read_exports
from flatstar.sources.paths import StoragePath, escape_glob
from flatstar.sources.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)
from flatstar.sources.warehouse import read_table

ROW_IDS_PER_FILE = 10**10
FILES_PER_TASK = 2000


@dataclass(frozen=True)
class DeliveryFiles:
    """CSV files under `source`. `listing` maps a path-derived `key` to each file's `name`, `number` and `loaded_at`."""

    source: str
    listing: DataFrame
    key_of: Callable[[Column], Column]

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> DeliveryFiles:
        """List a file or directory, using each file's path as `name` and its modification time as `loaded_at`."""
        files_df = spark.read.load(
            escape_glob(validate_source(spark, source)),
            "binaryFile",
            recursiveFileLookup=True,
        )
        modified_at = F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
            "loaded_at"
        )
        metadata_df = files_df.select(
            F.col("_metadata.file_path").alias("name"), modified_at
        )
        listing_df = materialize(
            number_rows(metadata_df, "number", ["name"])
        ).withColumn("key", F.col("name"))
        return cls(str(source), listing_df, lambda path: path)

    @classmethod
    def land(cls, files_df: DataFrame, line_end: str = "\r\n") -> DeliveryFiles:
        """Write each `export_files` row as a file in a flat directory that is deleted on application exit.

        Uses `file_id` as `name` and `received_at` as `loaded_at`. Spark's text writer creates the files, so this works
        on any file system. It ends each file with `line_end` and names it by partition ID and per-task file index.
        """
        spark = files_df.sparkSession
        numbered_df = number_rows(
            files_df.select("file_id", "received_at"), "number", ["file_id"], after=-1
        )
        numbered_df, file_count = materialize_with_metric(numbered_df, F.count("*"))
        num_partitions = max(
            spark.sparkContext.defaultParallelism, file_count // FILES_PER_TASK
        )
        landing_dir = new_scratch_path(spark, "exports")
        (
            files_df.join(numbered_df, "file_id")
            .repartitionById(
                num_partitions, (F.col("number") % num_partitions).cast("int")
            )
            .sortWithinPartitions("number")
            .select(F.coalesce("content", F.lit("")))
            .write.option("maxRecordsPerFile", 1)
            .text(landing_dir, compression="none", lineSep=line_end)
        )
        StoragePath(spark, landing_dir).remove_at_exit()

        def parse_file_number(path: Column) -> Column:
            partition_id, file_index = (
                F.regexp_extract(path, r"/part-(\d+)-[^/]*-c(\d+)\.txt$", group)
                for group in (1, 2)
            )
            return file_index.cast("bigint") * num_partitions + partition_id.cast(
                "bigint"
            )

        listing_cols = {
            "key": F.col("number"),
            "name": F.col("file_id").cast("string"),
            "loaded_at": F.col("received_at"),
        }
        return cls(
            landing_dir,
            numbered_df.withColumns(listing_cols).select("number", *listing_cols),
            parse_file_number,
        )

    def records(self) -> DataFrame:
        """Return the output of `read_exports` with `loaded_at` and `row_id` added."""
        return _with_row_id(
            read_exports(
                self.listing.sparkSession, self.source, describe=self._describe
            ),
            "record_no",
        )

    def lines(self) -> DataFrame:
        """Return the output of `read_export_lines` with `loaded_at` and `row_id` added."""
        lines_df = read_export_lines(
            self.listing.sparkSession, self.source, describe=self._describe
        )
        return _with_row_id(lines_df, "line_no")

    def _describe(self, df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("key", self.key_of(F.col("delivery"))).join(
            self.listing, "key"
        )
        return joined_df.withColumn("delivery", F.col("name")).drop("key", "name")


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_offers` in the format of `DeliveryFiles.records`, one delivery per batch. Duplicates get distinct IDs."""
    raw_df = read_table(spark, data_dir, RAW_OFFERS).select(
        F.col("batch_id").cast("string").alias("delivery"),
        "record_no",
        F.col("received_at").alias("loaded_at"),
        *RAW_FIELDS,
        "_metadata.file_path",
        "_metadata.row_index",
    )
    files_df = materialize(
        number_rows(raw_df.select("file_path").distinct(), "number", ["file_path"])
    )
    return _with_row_id(raw_df.join(files_df, "file_path"), "row_index").drop(
        "file_path", "row_index"
    )


def _with_row_id(df: DataFrame, position_col: str) -> DataFrame:
    overflow_error = F.raise_error(
        f"a file has more than {ROW_IDS_PER_FILE} records; split it"
    )
    row_id = F.when(
        F.col(position_col) < ROW_IDS_PER_FILE,
        F.col("number") * ROW_IDS_PER_FILE + F.col(position_col),
    )
    return df.withColumn("row_id", row_id.otherwise(overflow_error)).drop("number")
