"""Data quality audits of the tables in `data_dir`. Any output tables go to the `target` warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatstar.quality import areas, columns, keys, loads, rules
from flatstar.schemas import AREA_REVIEWS
from flatstar.sources.warehouse import Warehouse, read_staged, read_table
from flatstar.star.model import Star
from flatstar.star.statuses import read_statuses


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan facts, which reports would drop, and unreferenced dimension members."""
    return keys.check_foreign_keys(Star.open(spark, data_dir))


def audit_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and duplicate members, which split or inflate a member's totals."""
    return keys.check_dimension_keys(Star.open(spark, data_dir))


def audit_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with multiple parents, which make drill-downs ambiguous, and count the affected facts."""
    return keys.check_hierarchies(Star.open(spark, data_dir))


def audit_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and overlong strings that a database enforcing the star schema's constraints would reject."""
    return columns.check_star_constraints(Star.open(spark, data_dir))


def audit_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged strings against the star schema's declared column widths before a load."""
    return columns.check_staged_widths(read_staged(spark, data_dir))


def audit_city_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the list of capitals for lookup key collisions and entries with no matching offers."""
    return loads.check_status_list(
        read_statuses(spark, data_dir), read_staged(spark, data_dir)
    )


def audit_unmatched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged offers that a load against the stored dimensions would drop, and flag the failed lookups."""
    return loads.unmatched_offers(
        read_staged(spark, data_dir), Star.open(spark, data_dir)
    )


def audit_city_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names whose offers would fan out in a join on name alone."""
    return loads.city_fanout(read_staged(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly staged and fact row counts, accounting for dropped rows, deduplication and fan-out."""
    return loads.reconcile_load(read_staged(spark, data_dir))


def audit_area_outliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count area outliers per region and write the affected offers to `areas_to_review`."""
    staged = read_staged(spark, data_dir)
    Warehouse(spark, target).store(
        "areas_to_review", areas.find_suspect_area_offers(staged)
    )
    return areas.suspect_areas_by_region(staged)


def audit_area_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose area is still inconsistent with the stated price per metre after the repair."""
    return areas.find_inconsistent_areas(read_staged(spark, data_dir))


def audit_repair_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the area repair heuristic against manual reviews."""
    return areas.repair_hit_rates(
        read_staged(spark, data_dir), read_table(spark, data_dir, AREA_REVIEWS)
    )


def validation_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the staging and fact tables against all rules and write the results to `validation_summary`."""
    results = rules.check_staging(read_staged(spark, data_dir)).union(
        rules.check_fact(Star.open(spark, data_dir))
    )
    return Warehouse(spark, target).store("validation_summary", results)
