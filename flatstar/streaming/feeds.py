"""Streaming file sources and helpers for running streaming queries that write to a warehouse.

On restart, Spark replays the uncommitted micro-batch with the same batch ID and rows. Every sink in this
package is idempotent, even after a partial write, which gives exactly-once semantics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatstar.schemas import Table
from flatstar.sources.exports import report_hidden_files
from flatstar.sources.paths import StoragePath
from flatstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Rate limit and trigger settings for a stream.

    Attributes:
        files_per_batch: maximum number of files per micro-batch; remaining files go to later batches.
        interval: processing-time trigger interval, such as `1 minute`, for a query that runs indefinitely.
            If unset, the query processes all available data and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Read a table as a stream that processes each added file once."""
    path = Warehouse(spark, data_dir).path(table)
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"no feed at {path}")
    parent, _, name = path.rpartition("/")
    # The table may be a directory or a single file, and a streaming source only accepts a file via a glob pattern.
    glob_pattern = f"{parent}/{{{name}}}"
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", options.files_per_batch)
        .parquet(glob_pattern)
    )


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Stream the CSV files under `inbox_dir` as `export_files` rows, with `path` instead of `content`.

    Spark processes each path once, so a redelivered file must arrive in a different subdirectory. It skips
    names that start with `_` or `.`; any such files present at startup are reported.
    """
    report_hidden_files(spark, inbox_dir)
    reader_options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": options.files_per_batch,
    }
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.load(
        str(inbox_dir), "binaryFile", schema, **reader_options
    ).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "path",
    )


def run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    options: StreamOptions = StreamOptions(),
) -> None:
    """Start or resume a streaming query using the checkpoint `name` in `warehouse`, and block until it terminates."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
