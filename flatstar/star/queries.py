"""Star schema jobs over the tables in `data_dir`. Jobs that write output use the warehouse directory `target`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions.housing import area_category, price_per_m2
from flatstar.operators.relational import union_all
from flatstar.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_MARKET,
    DIM_OFFER,
    DIM_PROPERTY,
    DIMENSIONS,
    FACT,
    Dimension,
    Table,
)
from flatstar.session import run_concurrently
from flatstar.sources.findings import report_findings
from flatstar.sources.warehouse import Warehouse, read_staged, create_target_warehouse
from flatstar.star import merge, upkeep
from flatstar.star.dimensions import GRAIN, Geography, build_dimension
from flatstar.star.facts import EXACT_RULES
from flatstar.star.load import LoadOptions, copy_star, load_star
from flatstar.star.model import Star
from flatstar.star.offers import transform_staged_offers, get_undated_rows
from flatstar.star.repair import repair_star
from flatstar.star.statuses import read_statuses

FACT_BY_DATE = Table("fact_by_date", FACT.columns, partition_by="date_key")

VIEW_ATTRIBUTES = (
    *("offer_type", "market_label"),
    *("label", "year", "quarter", "month"),
    *("country", "region", "city", "population", "status_label"),
    *("property_type", "floor", "area_category", "rooms_category"),
)


def repair_and_band_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged offer's cleaned area, area and room categories, and price per square metre."""
    return transform_staged_offers(read_staged(spark, data_dir)).select(
        "row_id",
        F.col("area").alias("clean_area"),
        "area_code",
        area_category(F.col("area_code")).alias("area_category"),
        "rooms_category",
        price_per_m2().alias("price_m2"),
    )


def build_label_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the seller-type and market dimensions and return the members of both."""
    warehouse = Warehouse(spark, target)
    offers = transform_staged_offers(read_staged(spark, data_dir))

    def write_dimension(name: str, dimension: Dimension) -> DataFrame:
        stored = warehouse.store(dimension, build_dimension(offers, dimension))
        members = stored.select(F.lit(name), *dimension.identity, dimension.key)
        return members.toDF("dimension", "label", "member_key")

    tasks = [
        partial(write_dimension, "offer", DIM_OFFER),
        partial(write_dimension, "market", DIM_MARKET),
    ]
    return union_all(run_concurrently(spark, tasks))


def build_dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the date dimension. Unparseable month values are reported, or raise an error if `strict`."""
    warehouse = Warehouse(spark, target)
    staged = read_staged(spark, data_dir)
    invalid_months = (
        get_undated_rows(staged).groupBy("month").agg(F.count("*").alias("offers"))
    )
    report_findings(
        warehouse,
        "unreadable_months",
        invalid_months,
        "month texts can't be read",
        strict=strict,
    )
    return warehouse.store(
        DIM_DATE, build_dimension(transform_staged_offers(staged), DIM_DATE)
    )


def build_dim_location(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the location dimension. Capitals are matched by name, ignoring case and non-Polish accents."""
    rows = build_dimension(
        transform_staged_offers(read_staged(spark, data_dir)),
        DIM_LOCATION,
        _read_geography(spark, data_dir),
    )
    return Warehouse(spark, target).store(DIM_LOCATION, rows)


def build_dim_property(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the property dimension: one row per staged combination of building type, floor, area and room category."""
    rows = build_dimension(
        transform_staged_offers(read_staged(spark, data_dir)), DIM_PROPERTY
    )
    return Warehouse(spark, target).store(DIM_PROPERTY, rows)


def star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema using loose dimension lookups and return the denormalized facts."""
    options = LoadOptions(_read_geography(spark, data_dir))
    return _denormalize_facts(
        load_star(Warehouse(spark, target), read_staged(spark, data_dir), options)
    )


def star_load_full_match(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load the star schema using exact dimension lookups, which never drop or fan out an offer with a valid date."""
    options = LoadOptions(_read_geography(spark, data_dir), EXACT_RULES, overwrite)
    star = load_star(Warehouse(spark, target), read_staged(spark, data_dir), options)
    return _denormalize_facts(star).drop("area_code")


def star_load_ignoring_case(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema with case-insensitive matching, so `AGENCY` and `agency` map to the same member."""
    options = LoadOptions(_read_geography(spark, data_dir), ignore_case=True)
    return _denormalize_facts(
        load_star(Warehouse(spark, target), read_staged(spark, data_dir), options)
    )


def star_load_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resume a load by copying the already populated dimensions unchanged and loading the fact table."""
    warehouse = Warehouse(spark, target)
    copy_star(Star.open(spark, data_dir), warehouse, DIMENSIONS)
    return load_star(warehouse, read_staged(spark, data_dir)).fact


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of the star schema that analysts can query without joins."""
    return Star.open(spark, data_dir).facts_with(*VIEW_ATTRIBUTES)


def fact_quarter_scan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = 2022,
    quarter: int = 1,
) -> DataFrame:
    """Write the fact table partitioned by date and read one quarter using partition pruning."""
    star = Star.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    dates = star.table(DIM_DATE).where(
        (F.col("year") == year) & (F.col("quarter") == quarter)
    )
    warehouse.replace(FACT_BY_DATE, star.fact)
    return (
        warehouse.read_partitions_of(FACT_BY_DATE, dates)
        .join(dates, "date_key")
        .select(*FACT.columns, "year_month")
    )


def dim_location_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest staged rows into a copy of the location dimension and return each row with its action."""
    warehouse = Warehouse(spark, target)
    copy_star(Star.open(spark, data_dir), warehouse, [DIM_LOCATION])
    merged = upkeep.upsert_locations(warehouse, read_staged(spark, data_dir))
    return merged.select("stored_key", "location_key", *GRAIN[DIM_LOCATION], "action")


def dim_property_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new members from staging to a copy of the property dimension."""
    warehouse = Warehouse(spark, target)
    copy_star(Star.open(spark, data_dir), warehouse, [DIM_PROPERTY])
    return upkeep.append_properties(warehouse, read_staged(spark, data_dir)).drop(
        "area_category"
    )


def fact_merge_new_offers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new staged offers into a copy of the star schema and return counts by month."""
    warehouse = Warehouse(spark, target)
    copy_star(Star.open(spark, data_dir), warehouse)
    return merge.merge_new_offers(warehouse, read_staged(spark, data_dir))


def fact_replace_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staged months in a copy of the star schema and return a summary of every month in the result."""
    warehouse = Warehouse(spark, target)
    copy_star(Star.open(spark, data_dir), warehouse)
    return merge.replace_months(warehouse, read_staged(spark, data_dir))


def star_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the star schema without duplicate members or orphan and duplicate facts, and return the fact lineage."""
    return repair_star(
        Star.open(spark, data_dir), create_target_warehouse(spark, target, data_dir)
    )


def location_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each city's population as SCD Type 2 history, so older offers keep their point-in-time value."""
    versions = upkeep.build_population_history(read_staged(spark, data_dir))
    return Warehouse(spark, target).store("location_history", versions)


def _read_geography(spark: SparkSession, data_dir: str) -> Geography:
    return Geography(read_statuses(spark, data_dir))


def _denormalize_facts(star: Star) -> DataFrame:
    labels = ("offer_type", "market_label", "year", "month_label")
    facts = star.facts_with(*labels, *GRAIN[DIM_LOCATION], *GRAIN[DIM_PROPERTY])
    return facts.withColumnRenamed("market_label", "market")
