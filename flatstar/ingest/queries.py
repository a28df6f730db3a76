"""Import jobs for the deliveries in `data_dir`. Jobs that write use the warehouse directory `target`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.ingest import diagnostics
from flatstar.ingest.bulk import bulk_load
from flatstar.ingest.importer import import_records
from flatstar.ingest.validation import validate_records, is_accepted
from flatstar.schemas import (
    EXPORT_FILES,
    OFFER_FIELDS,
    RAW_OFFERS,
    REJECTS,
    STAGING,
    VALIDATION_COLUMNS,
)
from flatstar.sources.deliveries import DeliveryFiles, read_raw_feed
from flatstar.sources.warehouse import Warehouse, read_table


def export_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra header fields, and whether it can still be imported."""
    return diagnostics.check_headers(read_table(spark, data_dir, EXPORT_FILES))


def csv_scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export file records as untrimmed text, numbered for traceability."""
    records = DeliveryFiles.land(read_table(spark, data_dir, EXPORT_FILES)).records()
    return _with_file_id(records).select("file_id", "record_no", *OFFER_FIELDS)


def import_offer_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the export files, quarantine rejected records and return the new staging table."""
    warehouse = Warehouse(spark, target)
    import_records(
        DeliveryFiles.land(read_table(spark, data_dir, EXPORT_FILES)).records(),
        warehouse,
    )
    return _with_file_id(warehouse.read(STAGING)).select(
        "file_id", "record_no", *OFFER_FIELDS
    )


def bulk_load_offer_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load staging strictly by column position and report loaded and rejected line counts per file."""
    files = read_table(spark, data_dir, EXPORT_FILES)
    counts = bulk_load(
        DeliveryFiles.land(files, line_end="\n").lines(), Warehouse(spark, target)
    )
    counts_by_file = files.select("file_id").join(
        _with_file_id(counts), "file_id", "left"
    )
    return counts_by_file.fillna(0, ["loaded", "refused"])


def parse_offer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into typed columns and flag whether each record passes validation."""
    validated_df = validate_records(read_table(spark, data_dir, RAW_OFFERS))
    return validated_df.select(
        "batch_id", "record_no", *OFFER_FIELDS, is_accepted().alias("accepted")
    )


def reject_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the raw feed and return the quarantined records with their failure stage and reasons."""
    warehouse = Warehouse(spark, target)
    import_records(read_raw_feed(spark, data_dir), warehouse)
    batch_id = F.col("delivery").cast("bigint").alias("batch_id")
    return warehouse.read(REJECTS).select(batch_id, "record_no", *VALIDATION_COLUMNS)


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records an import would insert and reject, per batch and overall."""
    return diagnostics.count_import_outcomes(read_table(spark, data_dir, RAW_OFFERS))


def reject_sample(
    spark: SparkSession, data_dir: str, count: int = diagnostics.SAMPLE_SIZE
) -> DataFrame:
    """Return the first `count` unparsable records of each batch with their raw values."""
    return diagnostics.first_parse_rejects(
        read_table(spark, data_dir, RAW_OFFERS), count
    )


def field_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data loss per field on import, including optional values that silently become null."""
    return diagnostics.count_field_outcomes(read_table(spark, data_dir, RAW_OFFERS))


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.select(F.col("delivery").cast("bigint").alias("file_id"), "*").drop(
        "delivery"
    )
