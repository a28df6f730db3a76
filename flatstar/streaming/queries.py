"""Streaming jobs over the source tables in `data_dir`.

Each job stores its tables and checkpoint in the warehouse directory `target`. When restarted with the same
`target`, it processes only new files. It returns its result once all available input has been processed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatstar.schemas import EXPORT_FILES, FACT, RAW_OFFERS, STAGED_OFFERS
from flatstar.sources.warehouse import Warehouse
from flatstar.star.dimensions import Geography
from flatstar.star.model import Star
from flatstar.star.statuses import read_statuses
from flatstar.streaming import imports, monitor, prices, star
from flatstar.streaming.feeds import (
    StreamOptions,
    read_table_stream,
    read_inbox_stream,
    run_stream,
)


def stream_import_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
    inbox: str | None = None,
) -> DataFrame:
    """Ingest export files incrementally; a redelivered file replaces the earlier one with the same name.

    Files are read from the `export_files` table or, if `inbox` is set, from the CSV files under that directory.
    """
    warehouse = Warehouse(spark, target)
    warehouse.create(*imports.TABLES)
    files_df = (
        read_inbox_stream(spark, inbox, pace)
        if inbox
        else read_table_stream(spark, data_dir, EXPORT_FILES, pace)
    )
    run_stream(
        files_df.writeStream.foreachBatch(partial(imports.import_batch, warehouse)),
        warehouse,
        "import",
        pace,
    )
    return imports.get_import_status(warehouse)


def stream_reject_monitor(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
    alarm_percent: float = 20,
) -> DataFrame:
    """Maintain daily record and reject counts, flagging days whose reject rate exceeds `alarm_percent`."""
    warehouse = Warehouse(spark, target)
    warehouse.create(*monitor.TABLES)
    sink = partial(monitor.monitor_batch, warehouse, alarm_percent=alarm_percent)
    run_stream(
        read_table_stream(spark, data_dir, RAW_OFFERS, pace).writeStream.foreachBatch(
            sink
        ),
        warehouse,
        "rejects",
        pace,
    )
    return warehouse.read(monitor.DAILY_REJECTS)


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Load deduplicated offers into the star schema and return control totals by month and region."""
    warehouse = Warehouse(spark, target)
    warehouse.create(*star.LOAD_TABLES)
    sink = partial(
        star.load_batch, warehouse, geography=Geography(read_statuses(spark, data_dir))
    )
    run_stream(
        read_table_stream(
            spark, data_dir, STAGED_OFFERS, pace
        ).writeStream.foreachBatch(sink),
        warehouse,
        "star",
        pace,
    )
    return star.compute_regional_totals(Star(warehouse.read))


def stream_cube_measures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally update monthly measures per region, with no cutoff for late-arriving facts."""
    warehouse = Warehouse(spark, target)
    warehouse.create(star.REGIONAL_MEASURES)
    sink = partial(star.absorb_facts, warehouse, Star.open(spark, data_dir))
    run_stream(
        read_table_stream(spark, data_dir, FACT, pace).writeStream.foreachBatch(sink),
        warehouse,
        "measures",
        pace,
    )
    return warehouse.read(star.REGIONAL_MEASURES).drop("rate_sum", "rated", "batch")


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
    benchmark_year: int = 2022,
    min_offers: int = 10,
    factor: float = 2,
) -> DataFrame:
    """Write an alert for each incoming offer whose price per m2 is an outlier against its city's benchmark."""
    warehouse = Warehouse(spark, target)
    benchmarks_df = prices.compute_city_benchmarks(
        Star.open(spark, data_dir), benchmark_year, min_offers
    )
    benchmarks_df = warehouse.store(prices.BENCHMARKS, benchmarks_df)
    alerts_df = prices.price_alerts(
        read_table_stream(spark, data_dir, STAGED_OFFERS, pace), benchmarks_df, factor
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "path", warehouse.path(prices.PRICE_ALERTS)
    )
    run_stream(writer, warehouse, "alerts", pace)
    return warehouse.read(prices.PRICE_ALERTS)


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: StreamOptions = StreamOptions(),
    fold: bool = True,
) -> DataFrame:
    """Maintain the latest asking price per listing; late snapshots of earlier months never overwrite it.

    Each micro-batch only appends its own updates. They are compacted into `latest_prices` once enough accumulate
    and when the stream ends. Frequent small runs can skip the final compaction with `fold=False`; the result is
    up to date either way.
    """
    warehouse = Warehouse(spark, target)
    warehouse.create(prices.LATEST_PRICES, prices.PRICE_UPDATES)
    staged_df = read_table_stream(spark, data_dir, STAGED_OFFERS, pace)
    run_stream(
        staged_df.writeStream.foreachBatch(partial(prices.absorb_prices, warehouse)),
        warehouse,
        "prices",
        pace,
    )
    if fold:
        prices.compact_price_updates(warehouse)
    return prices.read_current_prices(warehouse).select(
        "row_id", "year_month", "price", "sightings", "highest_price"
    )
