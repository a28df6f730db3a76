"""End-to-end pipelines that load the deliveries in `data_dir` into a warehouse in the `target` directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flatstar.plans.build import STEPS, build_warehouse, resolve_steps, control_totals
from flatstar.plans.curated import load_curated
from flatstar.schemas import (
    AREA_REVIEWS,
    DIM_LOCATION,
    EXPORT_FILES,
    REJECTS,
    STAGING,
    STAR_TABLES,
    Table,
)
from flatstar.sources.deliveries import DeliveryFiles, read_raw_feed
from flatstar.sources.warehouse import (
    Warehouse,
    read_staged,
    read_table,
    create_target_warehouse,
)
from flatstar.star.dimensions import Geography
from flatstar.star.load import LoadOptions
from flatstar.star.statuses import read_statuses

RUN_LOG = Table(
    "run_log",
    {"step": "string", "table_name": "string", "row_count": "bigint"},
    partition_by="step",
)


def warehouse_build_all(
    spark: SparkSession, data_dir: str, target: str | None = None, step: str = "all"
) -> DataFrame:
    """Build the star schema from the export files and return control totals for every table written."""
    records = None
    if "import" in resolve_steps(step):
        records = DeliveryFiles.land(
            read_table(spark, data_dir, EXPORT_FILES)
        ).records()
    warehouse = build_warehouse(
        spark, records, target, step, options=_build_load_options(spark, data_dir)
    )
    return control_totals(warehouse, (STAGING, REJECTS, *STAR_TABLES))


def warehouse_package_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the raw feed into a catalog database step by step, as a scheduler would, then rerun all steps.

    Returns the run log: each table's row count after every step and after the `rerun`. Equal counts
    after `data` and `rerun` show that the pipeline is idempotent and safe for a scheduler to retry.
    """
    records = read_raw_feed(spark, data_dir)
    warehouse = Warehouse(spark, target)
    options = _build_load_options(spark, data_dir)
    database = database or f"flatstar_{uuid.uuid4().hex}"
    for log_partition, steps in [*((step, [step]) for step in STEPS), ("rerun", STEPS)]:
        for step in steps:
            build_warehouse(
                spark, records, warehouse.root, step, database=database, options=options
            )
        warehouse.replace_partition(
            RUN_LOG, log_partition, control_totals(warehouse, (STAGING, *STAR_TABLES))
        )
    return warehouse.read(RUN_LOG)


def curated_warehouse_load(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load a new star schema using reviewed areas and resolved towns, and return each staged offer's outcome."""
    reviews, locations = (
        read_table(spark, data_dir, table) for table in (AREA_REVIEWS, DIM_LOCATION)
    )
    warehouse = create_target_warehouse(spark, target, data_dir)
    geography = _build_load_options(spark, data_dir).geography
    return load_curated(
        warehouse, read_staged(spark, data_dir), reviews, locations, geography, strict
    )


def _build_load_options(spark: SparkSession, data_dir: str) -> LoadOptions:
    return LoadOptions(Geography(read_statuses(spark, data_dir)))
