"""Repair a star schema that has duplicate dimension members, duplicate facts or unresolved foreign keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError
from flatstar.functions.logic import any_of
from flatstar.operators.relational import union_all
from flatstar.schemas import DIMENSIONS, FACT, FACT_KEYS, MONTHLY_FACT, Dimension, Table
from flatstar.session import run_concurrently
from flatstar.sources.findings import report_findings
from flatstar.sources.warehouse import Warehouse
from flatstar.star.facts import with_year_month
from flatstar.star.model import Star

MERGED_KEYS = Table(
    "merged_keys",
    {"dimension": "string", "removed_key": "bigint", "surviving_key": "bigint"},
)
ORPHAN_FACTS = Table("orphan_facts", {**FACT.columns, "unknown_keys": "string"})
FACT_LINEAGE = Table(
    "fact_origins", {**FACT.columns, "stored_facts": "bigint", "rekeyed": "bigint"}
)


def repair_star(star: Star, warehouse: Warehouse) -> DataFrame:
    """Write and validate a repaired copy of `star`, and return `fact_origins`: each fact with its source row count.

    Dimensions are deduplicated by natural key, keeping the lowest surrogate key. Facts are remapped to that key,
    and the mappings are recorded in `merged_keys`. Facts with an unknown key are quarantined in `orphan_facts`,
    and the rest are deduplicated. The repair is idempotent.
    """
    members = {
        dimension: _with_surviving_keys(star.table(dimension), dimension)
        for dimension in DIMENSIONS
    }
    is_duplicate = F.col("removed_key") != F.col("surviving_key")
    tables = {
        dimension: rows.where(~is_duplicate) for dimension, rows in members.items()
    }
    tables[MERGED_KEYS] = union_all(
        MERGED_KEYS.conform(rows.where(is_duplicate)) for rows in members.values()
    )
    tables[FACT_LINEAGE] = _remap_fact_keys(star.fact, members)
    orphans = star.with_key_checks(star.fact).where(F.col("unknown_keys") != "")
    quarantine_orphans = partial(
        report_findings, warehouse, ORPHAN_FACTS, orphans, "facts have unknown keys"
    )
    run_concurrently(
        warehouse.spark, [partial(warehouse.replace_all, tables), quarantine_orphans]
    )

    warehouse.replace(
        MONTHLY_FACT,
        with_year_month(warehouse.read(FACT_LINEAGE), Star(warehouse.read)),
    )
    validate_star_integrity(Star(warehouse.read))
    return warehouse.read(FACT_LINEAGE)


def validate_star_integrity(star: Star) -> None:
    """Raise `DataQualityError` if a fact has an unresolved foreign key or a dimension has duplicate members."""
    orphans = star.with_key_checks(star.fact).where(F.col("unknown_keys") != "")
    member_counts = union_all(
        star.table(table).groupBy(*table.identity).count().select("count")
        for table in DIMENSIONS
    )
    orphan_count, duplicate_count = run_concurrently(
        orphans.sparkSession,
        [orphans.count, member_counts.where(F.col("count") > 1).count],
    )
    if orphan_count or duplicate_count:
        raise DataQualityError(
            f"{orphan_count} facts have unknown keys and {duplicate_count} members are stored twice"
        )


def _with_surviving_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    return members.withColumns(
        {
            "dimension": F.lit(dimension.name),
            "removed_key": F.col(dimension.key),
            "surviving_key": F.min(dimension.key).over(
                Window.partitionBy(*dimension.identity)
            ),
        }
    )


def _remap_fact_keys(
    facts: DataFrame, members: dict[Dimension, DataFrame]
) -> DataFrame:
    facts = facts.withColumnsRenamed({key: f"stored_{key}" for key in FACT_KEYS})
    for dimension, rows in members.items():
        stored_key = f"stored_{dimension.key}"
        facts = facts.join(
            rows.select(dimension.key, "surviving_key").toDF(stored_key, dimension.key),
            stored_key,
        )
    is_rekeyed = any_of(F.col(key) != F.col(f"stored_{key}") for key in FACT_KEYS)
    return facts.groupBy(*FACT.columns).agg(
        F.count("*").alias("stored_facts"), F.count_if(is_rekeyed).alias("rekeyed")
    )
