"""Side outputs for rows that need manual review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from flatstar.errors import DataQualityError
from flatstar.schemas import Table
from flatstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_findings(
    warehouse: Warehouse,
    table: Table | str,
    findings: DataFrame,
    what: str,
    *,
    strict: bool = False,
) -> None:
    """Overwrite `table` with `findings`. If there are any, warn or, if `strict`, raise. `what` describes the rows."""
    target_table = Table.like(table, findings) if isinstance(table, str) else table
    if count := warehouse.replace(target_table, findings):
        message = f"{count} {what}; see {warehouse.path(target_table)}"
        if strict:
            raise DataQualityError(message)
        log.warning(message)
