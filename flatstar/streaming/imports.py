"""Streaming import of export files. A newer file supersedes an older one with the same name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.ingest.validation import (
    accepted_records,
    validate_records,
    rejected_records,
)
from flatstar.schemas import OFFER_FIELDS, RAW_FIELDS, VALIDATION_COLUMNS, Table
from flatstar.session import run_concurrently
from flatstar.sources.exports import read_contents, read_exports
from flatstar.sources.scratch import scratch_table
from flatstar.sources.warehouse import Warehouse, get_partition_values

# All three tables are partitioned by the micro-batch in which a file arrived, so new files need no rewrites
# and a redelivery rewrites only the partition of the superseded file.
_FILE_KEY_COLUMNS = {"batch": "bigint", "file_id": "bigint"}
_RECORD_KEY_COLUMNS = _FILE_KEY_COLUMNS | {"record_no": "bigint"}
DELIVERIES = Table(
    "deliveries",
    _FILE_KEY_COLUMNS | {"file_name": "string", "received_at": "timestamp_ntz"},
    partition_by="batch",
)
FILE_STAGING = Table(
    "file_staging", _RECORD_KEY_COLUMNS | OFFER_FIELDS, partition_by="batch"
)
FILE_REJECTS = Table(
    "file_rejects",
    _RECORD_KEY_COLUMNS | VALIDATION_COLUMNS | RAW_FIELDS,
    partition_by="batch",
)
TABLES = (DELIVERIES, FILE_STAGING, FILE_REJECTS)


def import_batch(warehouse: Warehouse, files: DataFrame, batch: int) -> None:
    """Log incoming files, import those that are the latest for their file name, and delete superseded records."""
    warehouse.replace_partition(DELIVERIES, batch, files)
    deliveries = warehouse.read(DELIVERIES)
    with scratch_table(
        _get_latest_files(deliveries).where(F.col("batch") == batch)
    ) as latest_files:
        superseded = _get_latest_files(deliveries.where(F.col("batch") < batch)).join(
            latest_files, "file_name", "left_semi"
        )
        stale_batches = get_partition_values(DELIVERIES, superseded)

        def replace_records(table: Table, records: DataFrame) -> None:
            warehouse.replace_partition(table, batch, records)
            warehouse.delete(table, superseded.select("file_id"), stale_batches)

        validated = validate_records(
            _read_file_records(files.join(latest_files, "file_id", "left_semi"))
        )
        outputs = {
            FILE_STAGING: accepted_records(validated),
            FILE_REJECTS: rejected_records(validated),
        }
        run_concurrently(
            warehouse.spark,
            [partial(replace_records, *output) for output in outputs.items()],
        )


def get_import_status(warehouse: Warehouse) -> DataFrame:
    """Return the latest file ID, delivery count, accepted and rejected counts, and price total per file name."""
    accepted = warehouse.read(FILE_STAGING).groupBy("file_id")
    rejected = warehouse.read(FILE_REJECTS).groupBy("file_id")
    return (
        _get_latest_files(warehouse.read(DELIVERIES))
        .join(
            accepted.agg(
                F.count("*").alias("accepted"), F.sum("price").alias("price_sum")
            ),
            "file_id",
            "left",
        )
        .join(rejected.agg(F.count("*").alias("rejected")), "file_id", "left")
        .select(
            "file_name", "file_id", "deliveries", "accepted", "rejected", "price_sum"
        )
        .fillna(0, ["accepted", "rejected"])
    )


def _read_file_records(files: DataFrame) -> DataFrame:
    """Read records from `content`, or from `path` for inbox files. The per-batch file limit bounds the collect."""
    if "content" in files.columns:
        return read_contents(files.select("file_id", "content"))
    if paths := [path for (path,) in files.select("path").collect()]:
        return read_exports(files.sparkSession, paths).withColumn(
            "file_id", F.xxhash64("delivery")
        )
    return read_contents(files.select("file_id", F.lit("").alias("content")))


def _get_latest_files(deliveries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("received_at", "file_id", "batch")).alias("latest")
    latest_by_name = deliveries.groupBy("file_name").agg(
        latest, F.count("*").alias("deliveries")
    )
    return latest_by_name.select(
        "file_name", "latest.file_id", "latest.batch", "deliveries"
    )
