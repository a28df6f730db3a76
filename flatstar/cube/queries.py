"""Cube jobs for the star schema in `data_dir`. Jobs that persist results write to the warehouse directory `target`."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.cube import store
from flatstar.cube.members import list_members
from flatstar.cube.requests import CubeRequest, execute_request, drill_through
from flatstar.cube.totals import (
    HIERARCHIES,
    aggregate_all_subtotals,
    drill_down,
    status_totals,
    aggregate_time_by_geography,
)
from flatstar.schemas import DIM_DATE, DIM_MARKET, FACT_KEYS, STAR_TABLES
from flatstar.sources.warehouse import Warehouse
from flatstar.star.model import MEASURES, Star
from flatstar.star.statuses import CAPITAL_CODES

# Supply and price level by market and room category, from grand totals down to quarters and regions.
MARKET_OVERVIEW = CubeRequest(
    by=("market_label", "rooms_category"),
    drill={"time": "quarter", "geography": "region"},
    measures=(*MEASURES, "avg_price_m2"),
)
NEW_BUILDS_IN_CAPITALS = {"market_label": ("primary",), "status_code": CAPITAL_CODES}


def cube_process(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate keys, write the cube and return each cell's keys and measures. If `strict`, fail on key violations."""
    version = Warehouse(spark, data_dir).version(STAR_TABLES)
    cells = store.process_cube(
        Star.open(spark, data_dir),
        Warehouse(spark, target),
        strict=strict,
        version=version,
    )
    return cells.select(*FACT_KEYS, *MEASURES)


def cube_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each attribute's members with their caption, parent, position and offer count, for cube browsers."""
    return Warehouse(spark, target).store(
        "cube_members", list_members(Star.open(spark, data_dir))
    )


def cube_adhoc_query(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    request: CubeRequest = MARKET_OVERVIEW,
) -> DataFrame:
    """Run a request against the cube in `target`, processing the cube first if it is missing or stale."""
    cells = store.get_or_process_cells(
        Warehouse(spark, data_dir), Warehouse(spark, target)
    )
    return execute_request(request, cells, Star.open(spark, data_dir))


def cube_drill_through(
    spark: SparkSession,
    data_dir: str,
    where: Mapping[str, Collection] = NEW_BUILDS_IN_CAPITALS,
    attributes: Sequence[str] = (
        "label",
        "city",
        "offer_type",
        "property_type",
        "floor",
        "rooms_category",
    ),
) -> DataFrame:
    """Return the individual offers underlying the selected cube cells, to investigate unexpected totals."""
    return drill_through(Star.open(spark, data_dir), where, attributes)


def cube_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    built_before: int = 202201,
    since: int = 202112,
) -> DataFrame:
    """Refresh the monthly cube from `since` onward. If missing, build it first for months before `built_before`."""
    star = Star.open(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(store.MONTHLY_CUBE):
        store.build_monthly_cube(
            star.restricted(DIM_DATE, F.col("year_month") < built_before), warehouse
        )
    store.refresh_monthly_cube(star, warehouse, since)
    return warehouse.read(store.MONTHLY_CUBE)


def rollup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measures by year, quarter and month with a grand total, sorting each total before its detail rows."""
    return _rollup(Star.open(spark, data_dir), "time").orderBy(*HIERARCHIES["time"])


def rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measures by country, region and city with a grand total."""
    return _rollup(Star.open(spark, data_dir), "geography")


def cube_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by building type, floor, area category and room category, with all subtotals."""
    attributes = ("property_type", "floor", "area_code", "rooms_category")
    return aggregate_all_subtotals(
        Star.open(spark, data_dir).cells_with(*attributes), attributes
    )


def cube_offer_market_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write measures aggregated by seller type, market and year with all subtotals, for dashboard lookups."""
    attributes = ("offer_type", "market_label", "year")
    totals = aggregate_all_subtotals(
        Star.open(spark, data_dir).cells_with(*attributes), attributes
    )
    return Warehouse(spark, target).store("cube_offer_market_year", totals)


def cube_time_by_geography(
    spark: SparkSession, data_dir: str, market: str = "aftermarket"
) -> DataFrame:
    """Roll up one market by year and quarter and by region and city, with each city's share of its region's offers."""
    market_star = Star.open(spark, data_dir).restricted(
        DIM_MARKET, F.col("market_label") == market
    )
    return aggregate_time_by_geography(
        market_star.cells_with("year", "quarter", "region", "city")
    )


def offers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate offers by city status: national capital, regional capital or small town."""
    return status_totals(
        Star.open(spark, data_dir).cells_with("status_code", "status_label")
    )


def _rollup(star: Star, hierarchy: str) -> DataFrame:
    levels = HIERARCHIES[hierarchy]
    return drill_down(star.cells_with(*levels), {"level": levels})
