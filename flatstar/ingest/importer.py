"""The import step: overwrite staging with the accepted records and quarantine the rest."""

from __future__ import annotations

import logging
import textwrap
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flatstar.ingest.diagnostics import SAMPLE_SIZE, format_required_fields
from flatstar.ingest.validation import (
    PARSE,
    accepted_records,
    validate_records,
    rejected_records,
)
from flatstar.schemas import REJECTS, STAGING
from flatstar.sources.scratch import scratch_table
from flatstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Record counts for an import, with a sample of the first records that could not be parsed."""

    inserted: int
    rejected: int
    sample: tuple[Row, ...]

    @property
    def total(self) -> int:
        return self.inserted + self.rejected

    def __str__(self) -> str:
        lines = [
            f"{self.inserted} inserted, {self.rejected} rejected, {self.total} in total"
        ]
        for reject in self.sample:
            lines.append(
                f"record {reject.record_no} of {reject.delivery}\n{reject.reasons}"
            )
            lines.append(textwrap.indent(reject.raw_values, "    "))
        return "\n".join(lines)


def import_records(records: DataFrame, warehouse: Warehouse) -> ImportReport:
    """Split raw records from `Deliveries.records` into `staging` and `rejects`.

    Both tables are overwritten, so the import is idempotent. The records are parsed once, into a scratch
    table, which is faster than parsing them twice or caching them.
    """
    with scratch_table(validate_records(records)) as validated_df:
        counts = warehouse.replace_all(
            {
                STAGING: accepted_records(validated_df),
                REJECTS: rejected_records(validated_df),
            }
        )
    # Sort numbered deliveries numerically, and `q2.csv` before `q10.csv`.
    delivery_order = (
        F.col("delivery").try_cast("bigint"),
        F.length("delivery"),
        "delivery",
    )
    sample_df = (
        warehouse.read(REJECTS)
        .where(F.col("stage") == PARSE)
        .orderBy(*delivery_order, "record_no")
        .limit(SAMPLE_SIZE)
        .select(
            "delivery",
            "record_no",
            "reasons",
            format_required_fields().alias("raw_values"),
        )
    )
    report = ImportReport(counts[STAGING], counts[REJECTS], tuple(sample_df.collect()))
    log.info("import finished: %s", report)
    return report
