"""Warehouse build pipeline: the import, schema and data steps, run together or individually."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.errors import FlatstarError, StepFailedError
from flatstar.ingest.importer import import_records
from flatstar.operators.relational import union_all
from flatstar.schemas import STAGING, STAR_TABLES, Table
from flatstar.sources.catalog import create_database
from flatstar.sources.deliveries import DeliveryFiles
from flatstar.sources.warehouse import Warehouse
from flatstar.star.load import LoadOptions, load_star

log = logging.getLogger(__name__)

STEPS = ("import", "schema", "data")
ALL_STEPS = "all"


def build_warehouse(
    spark: SparkSession,
    source: str | DataFrame | None,
    target: str | None,
    step: str = ALL_STEPS,
    *,
    database: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> Warehouse:
    """Run one step, or all steps in order, on the warehouse in the `target` directory.

    `import` overwrites staging from `source`: a CSV file, a directory of CSV files or `DeliveryFiles` records.
    `schema` creates any missing star schema tables. `data` loads the empty ones from staging.
    Steps share state only through stored tables, so each can be run independently and safely rerun.
    The first failure aborts the run with a `StepFailedError`.
    """
    selected_steps = resolve_steps(step)
    warehouse = Warehouse(spark, target, database)
    actions = {
        "database": lambda: create_database(spark, database, warehouse.root),
        "import": lambda: _import_step(warehouse, source),
        "schema": lambda: warehouse.create(*STAR_TABLES),
        "data": lambda: _data_step(warehouse, options),
    }
    for name in ("database", *selected_steps) if database else selected_steps:
        log.info("step '%s' starts on %s", name, warehouse.root)
        try:
            actions[name]()
        except Exception as error:
            raise StepFailedError(name, error) from error
    return warehouse


def resolve_steps(step: str) -> tuple[str, ...]:
    """Resolve a case-insensitive step name to the steps to run."""
    name = step.strip().lower()
    if name not in (ALL_STEPS, *STEPS):
        raise ValueError(
            f"unknown step {step!r}; choose from {', '.join((ALL_STEPS, *STEPS))}"
        )
    return STEPS if name == ALL_STEPS else (name,)


def control_totals(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return `row_count` for each of `tables` that exists, plus `price_sum` and `area_sum` for offer tables."""

    def compute_totals(table: Table) -> DataFrame:
        sums = [
            (
                F.sum(name)
                if table.columns.get(name) == "double"
                else F.lit(None).cast("double")
            )
            for name in ("price", "area")
        ]
        return (
            warehouse.read(table)
            .agg(F.lit(table.name), F.count("*"), *sums)
            .toDF(*columns)
        )

    columns = ("table_name", "row_count", "price_sum", "area_sum")
    return union_all(
        compute_totals(table) for table in tables if warehouse.exists(table)
    )


def _import_step(warehouse: Warehouse, source: str | DataFrame | None) -> None:
    if source is None:
        raise ValueError("there is no source to import")
    records = (
        source
        if isinstance(source, DataFrame)
        else DeliveryFiles.at(warehouse.spark, source).records()
    )
    import_records(records, warehouse)


def _data_step(warehouse: Warehouse, options: LoadOptions) -> None:
    if not warehouse.exists(STAGING):
        raise FlatstarError(
            "staging is missing or unfinished; run the import step first"
        )
    load_star(warehouse, warehouse.read(STAGING), options)
