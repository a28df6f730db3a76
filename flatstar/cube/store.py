"""Materialized cubes: the full cube at dimension key grain and a small, incrementally refreshed monthly cube."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.quality.keys import find_dimension_violations
from flatstar.schemas import DIM_DATE, DIMENSIONS, FACT, FACT_KEYS, STAR_TABLES, Table
from flatstar.session import run_concurrently
from flatstar.sources.findings import report_findings
from flatstar.sources.warehouse import Warehouse
from flatstar.star.model import Star, sum_measures

log = logging.getLogger(__name__)

ATTRIBUTES = {
    name: dimension.columns[name]
    for dimension in DIMENSIONS
    for name in dimension.attributes
}
_MEASURE_COLUMNS = {"offers": "bigint", "price_sum": "double", "area_sum": "double"}
_RATE_COLUMNS = {"rate_sum": "double", "rated": "bigint"}

# Partitioned by month and sorted by location, enabling partition pruning on months and data skipping on regions.
CUBE_CELLS = Table(
    "cube_cells",
    dict.fromkeys(FACT_KEYS, "bigint") | ATTRIBUTES | _MEASURE_COLUMNS | _RATE_COLUMNS,
    partition_by="year_month",
    sort_by=("region", "city"),
)
# Single-row table holding the version of the star schema files that the cube was built from.
CUBE_SOURCE = Table("cube_source", {"version": "bigint"})
KEY_ERRORS = Table("cube_key_errors", {**FACT.columns, "unknown_keys": "string"})
DIMENSION_FAULTS = Table(
    "cube_dimension_faults",
    {
        "dimension": "string",
        "fault": "string",
        "member": "string",
        "relation": "string",
    },
)
MONTHLY_CUBE = Table(
    "monthly_cube",
    {
        "year_month": "int",
        "region": "string",
        "market_label": "string",
        **_MEASURE_COLUMNS,
    },
    partition_by="year_month",
)


def process_cube(
    star: Star,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    version: int | None = None,
) -> DataFrame:
    """Validate the star schema's keys, then overwrite and return `cube_cells`: one row per non-empty cell.

    Null keys, duplicate keys and members with multiple parents are written to `cube_dimension_faults`. Facts with
    an unknown key are written to `cube_key_errors` and excluded from the cube. If `strict`, any violation raises an
    error and leaves the stored cube unchanged. `version` is the source files' version, captured before reading them.
    """
    orphan_facts = star.with_key_checks(star.fact).where(F.col("unknown_keys") != "")
    report = partial(report_findings, warehouse, strict=strict)
    checks = [
        partial(
            report,
            DIMENSION_FAULTS,
            find_dimension_violations(star),
            "key errors in the dimensions",
        ),
        partial(report, KEY_ERRORS, orphan_facts, "facts have unknown keys"),
    ]

    def write_cells() -> None:
        warehouse.replace(CUBE_CELLS, star.cells_with(*ATTRIBUTES))
        warehouse.replace(
            CUBE_SOURCE,
            warehouse.spark.range(1, numPartitions=1).withColumn(
                "version", F.lit(version)
            ),
        )

    if strict:
        run_concurrently(warehouse.spark, checks)
        write_cells()
    else:
        run_concurrently(warehouse.spark, [*checks, write_cells])
    return warehouse.read(CUBE_CELLS)


def get_or_process_cells(source: Warehouse, warehouse: Warehouse) -> DataFrame:
    """Return the stored cube cells for the star schema in `source`, rebuilding them first if missing or stale."""
    version = source.version(STAR_TABLES)
    cube_exists = warehouse.exists(CUBE_CELLS) and warehouse.exists(CUBE_SOURCE)
    if cube_exists and warehouse.read(CUBE_SOURCE).first().version == version:
        return warehouse.read(CUBE_CELLS)
    log.info(
        "the cube in %s is missing or older than its star, and is processed",
        warehouse.root,
    )
    return process_cube(Star(source.read), warehouse, version=version)


def build_monthly_cube(star: Star, warehouse: Warehouse) -> None:
    """Overwrite `monthly_cube` with measures aggregated by month, region and market."""
    warehouse.replace(MONTHLY_CUBE, _monthly_cells(star))


def refresh_monthly_cube(star: Star, warehouse: Warehouse, since: int) -> None:
    """Recompute the month partitions from `since` (e.g. 202112) onward. Earlier ones are not computed or written."""
    incremental_star = star.restricted(DIM_DATE, F.col("year_month") >= since)
    warehouse.replace_partitions(MONTHLY_CUBE, _monthly_cells(incremental_star))


def _monthly_cells(star: Star) -> DataFrame:
    attributes = ("year_month", "region", "market_label")
    return star.cells_with(*attributes).groupBy(*attributes).agg(*sum_measures())
