"""Price alerts and latest-price tracking for incoming offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions.housing import is_priced, price_per_m2
from flatstar.functions.months import index_year_month
from flatstar.market.listings import LISTING_KEY, sightings
from flatstar.operators.quantiles import exact_median
from flatstar.operators.relational import SORT_KEY, with_sort_key
from flatstar.schemas import DIM_DATE, OFFER_FIELDS, CITY_KEY_COLUMNS, Table
from flatstar.sources.warehouse import Warehouse
from flatstar.star.model import Star
from flatstar.star.offers import transform_staged_offers

BENCHMARKS = Table(
    "price_benchmarks", {"city": "string", "region": "string", "benchmark_m2": "double"}
)
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "row_id": "bigint",
        "price_m2": "double",
        "benchmark_m2": "double",
        "alert": "string",
    },
)

# Columns of a listing's current row. Their order is the sort precedence used to select that row.
_CURRENT_PRICE_COLUMNS = {
    "year_month": "int",
    "loaded_at": "timestamp_ntz",
    "row_id": "bigint",
    "price": "double",
}
_PRICE_COLUMNS = (
    {name: OFFER_FIELDS[name] for name in LISTING_KEY}
    | _CURRENT_PRICE_COLUMNS
    | {"sightings": "bigint", "highest_price": "double", "batch": "bigint"}
)
# A snapshot with one row per listing, all tagged with the last compacted batch, and the deltas from later batches.
LATEST_PRICES = Table("latest_prices", _PRICE_COLUMNS)
PRICE_UPDATES = Table("price_updates", _PRICE_COLUMNS, partition_by="batch")
# Compact once updates reach this fraction of the snapshot's size, which keeps compaction cost proportional
# to the volume of incoming data.
COMPACTION_RATIO = 0.25


def compute_city_benchmarks(star: Star, year: int, min_offers: int) -> DataFrame:
    """Compute the median price per square metre in `year` for each city with at least `min_offers` offers."""
    unit_prices = star.restricted(DIM_DATE, F.col("year") == year).rates_with(
        *CITY_KEY_COLUMNS
    )
    return exact_median(unit_prices, CITY_KEY_COLUMNS, "rate", "benchmark_m2").where(
        F.col("offers") >= min_offers
    )


def price_alerts(staged: DataFrame, benchmarks: DataFrame, factor: float) -> DataFrame:
    """Return offers priced more than `factor` times below or above their benchmark, for batch or streaming input."""
    unit_price = price_per_m2()
    benchmark = F.col("benchmark_m2")
    alert = F.when(unit_price < benchmark / factor, "low").when(
        unit_price > benchmark * factor, "high"
    )
    return (
        transform_staged_offers(staged)
        .where(is_priced())
        .join(benchmarks, CITY_KEY_COLUMNS)
        .where(alert.isNotNull())
        .select(
            "row_id", unit_price.alias("price_m2"), "benchmark_m2", alert.alias("alert")
        )
    )


def absorb_prices(warehouse: Warehouse, staged: DataFrame, batch: int) -> None:
    """Write a batch's per-listing aggregates to `price_updates`; a replayed batch overwrites its own partition.

    Listings never expire, so their state is stored in tables instead of executor memory.
    """
    observations = sightings(staged).withColumns(
        {
            "year_month": index_year_month(F.col("period")),
            "sightings": F.lit(1),
            "highest_price": F.col("price"),
        }
    )
    warehouse.replace_partition(
        PRICE_UPDATES, batch, _aggregate_by_listing(observations)
    )
    if warehouse.size(PRICE_UPDATES) >= COMPACTION_RATIO * warehouse.size(
        LATEST_PRICES
    ):
        compact_price_updates(warehouse)


def compact_price_updates(warehouse: Warehouse) -> None:
    """Merge pending updates into `latest_prices`. Already merged updates left by a failure are skipped by batch ID."""
    last_batch = _read_pending_updates(warehouse).agg(F.max("batch")).first()[0]
    if last_batch is not None:
        write_table = (
            warehouse.rewrite
            if warehouse.holds_rows(LATEST_PRICES)
            else warehouse.replace
        )
        write_table(
            LATEST_PRICES,
            read_current_prices(warehouse).withColumn("batch", F.lit(last_batch)),
        )
        warehouse.truncate(PRICE_UPDATES)


def read_current_prices(warehouse: Warehouse) -> DataFrame:
    """Return the current row for each listing, merging pending updates on read."""
    snapshot = warehouse.read(LATEST_PRICES)
    updates = _read_pending_updates(warehouse)
    if updates.isEmpty():
        return snapshot.drop("batch")
    return _aggregate_by_listing(
        updates if snapshot.isEmpty() else snapshot.union(updates)
    )


def _read_pending_updates(warehouse: Warehouse) -> DataFrame:
    updates = warehouse.read(PRICE_UPDATES)
    last_compacted = warehouse.read(LATEST_PRICES).select("batch").first()
    return (
        updates.where(F.col("batch") > last_compacted.batch)
        if last_compacted
        else updates
    )


def _aggregate_by_listing(prices: DataFrame) -> DataFrame:
    listings = with_sort_key(prices, LISTING_KEY).groupBy(SORT_KEY, *LISTING_KEY)
    return listings.agg(
        F.max(F.struct(*_CURRENT_PRICE_COLUMNS)).alias("current"),
        F.sum("sightings").alias("sightings"),
        F.max("highest_price").alias("highest_price"),
    ).select(*LISTING_KEY, "current.*", "sightings", "highest_price")
