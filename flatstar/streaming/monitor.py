"""Monitor the daily rejection rate of the raw feed.

Duplicates can arrive arbitrarily late, so the monitor must track every record it has seen. State is stored as
bitmaps with one bit per record, each covering 64 consecutive record numbers. Setting a bit is idempotent,
which handles both duplicate records and replayed micro-batches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions.months import year_month
from flatstar.ingest.validation import validate_records, is_accepted
from flatstar.schemas import Table
from flatstar.sources.scratch import scratch_table
from flatstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_BITMAP_KEY_COLUMNS = {
    "year_month": "int",
    "day": "date",
    "batch_id": "bigint",
    "word": "bigint",
}
_BITMAP_COLUMNS = {"records": "bigint", "rejected": "bigint"}
SEEN_RECORDS = Table(
    "seen_records", _BITMAP_KEY_COLUMNS | _BITMAP_COLUMNS, partition_by="year_month"
)
DAILY_REJECTS = Table(
    "daily_rejects",
    {"day": "date", "records": "bigint", "rejected": "bigint", "alarm": "boolean"},
)
TABLES = (SEEN_RECORDS, DAILY_REJECTS)


def monitor_batch(
    warehouse: Warehouse, raw_offers: DataFrame, batch: int, alarm_percent: float
) -> None:
    """Mark records as seen, recompute counts for the affected days, and flag rejection rates above `alarm_percent`."""
    with scratch_table(_merge_bitmaps(_build_record_bitmaps(raw_offers))) as bitmaps:
        warehouse.append(SEEN_RECORDS, bitmaps)
        affected_days = bitmaps.select("day").distinct()
        daily_counts = (
            _merge_bitmaps(
                warehouse.read_partitions_of(SEEN_RECORDS, bitmaps).join(
                    affected_days, "day"
                )
            )
            .groupBy("day")
            .agg(*(F.sum(F.bit_count(name)).alias(name) for name in _BITMAP_COLUMNS))
            .withColumn(
                "alarm", 100 * F.col("rejected") > alarm_percent * F.col("records")
            )
        )
        with scratch_table(daily_counts) as updated_counts:
            warehouse.upsert(DAILY_REJECTS, updated_counts, ["day"])
            if alarm_count := updated_counts.where("alarm").count():
                log.warning(
                    "batch %d: on %d days, over %s%% of the records are rejected",
                    batch,
                    alarm_count,
                    alarm_percent,
                )


def _build_record_bitmaps(raw_offers: DataFrame) -> DataFrame:
    """Encode each record as a 64-bit bitmap with only that record's bit set."""
    day = F.col("received_at").cast("date")
    bitmask = F.expr("shiftleft(1L, int(record_no & 63))")
    return validate_records(raw_offers).select(
        year_month(F.year(day), F.month(day)).alias("year_month"),
        day.alias("day"),
        "batch_id",
        F.shiftright("record_no", 6).alias("word"),
        bitmask.alias("records"),
        F.when(is_accepted(), 0).otherwise(bitmask).alias("rejected"),
    )


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_BITMAP_KEY_COLUMNS).agg(
        *(F.bit_or(name).alias(name) for name in _BITMAP_COLUMNS)
    )
