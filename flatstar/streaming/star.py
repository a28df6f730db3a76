"""Incremental loading of the star schema and its monthly measures from micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.operators.relational import join_null_safe
from flatstar.schemas import (
    DIM_DATE,
    DIMENSIONS,
    MONTHLY_FACT,
    STAGED_OFFERS,
    STAR_TABLES,
    Dimension,
    Table,
)
from flatstar.session import run_concurrently
from flatstar.sources.scratch import scratch_table
from flatstar.sources.warehouse import Warehouse
from flatstar.star.dimensions import (
    GRAIN,
    Geography,
    get_dimension_counts,
    get_distinct_members,
    count_offers_by_member,
)
from flatstar.star.facts import EXACT_RULES, build_facts, with_year_month
from flatstar.star.merge import delivered_months
from flatstar.star.model import (
    PARTIAL_SUMS,
    Star,
    sum_measures,
    build_fact_aggregates,
    mean_rate,
)
from flatstar.star.offers import get_dated_offers, get_undated_rows
from flatstar.star.upkeep import append_members

UNDATED_STREAM_OFFERS = Table(
    "undated_arrivals", {**STAGED_OFFERS.columns, "batch": "bigint"}, "batch"
)
LOAD_TABLES = (*STAR_TABLES, UNDATED_STREAM_OFFERS)
REGIONAL_MEASURES = Table(
    "regional_measures",
    {
        "year_month": "int",
        "region": "string",
        "offers": "bigint",
        "price_sum": "double",
        "area_sum": "double",
        "avg_price_m2": "double",
        "rate_sum": "double",
        "rated": "bigint",
        "batch": "bigint",
    },
)


def load_batch(
    warehouse: Warehouse,
    staged: DataFrame,
    batch: int,
    geography: Geography = Geography(),
) -> None:
    """Append new dimension members from `staged`, then the facts that aren't already in the fact table.

    The stored tables are the only state, so deduplication has no time limit. The duplicate check reads only
    the month partitions in the batch, and doesn't shuffle them if the batch is small enough to broadcast.
    If all months in the batch are new, the check is skipped and the facts are appended directly.
    """
    offers_df = get_dated_offers(staged)

    def load_dimension(counts_df: DataFrame, dimension: Dimension) -> None:
        members_df = get_distinct_members(
            get_dimension_counts(counts_df, dimension), dimension
        )
        append_members(warehouse, dimension, members_df, GRAIN[dimension], geography)

    with scratch_table(count_offers_by_member(offers_df)) as counts_df:
        months, *_ = run_concurrently(
            warehouse.spark,
            [
                partial(delivered_months, get_dimension_counts(counts_df, DIM_DATE)),
                partial(
                    warehouse.replace_partition,
                    UNDATED_STREAM_OFFERS,
                    batch,
                    get_undated_rows(staged),
                ),
                *(
                    partial(load_dimension, counts_df, dimension)
                    for dimension in DIMENSIONS
                ),
            ],
        )
    star = Star(warehouse.read)
    existing_df = warehouse.read(MONTHLY_FACT).where(F.col("year_month").isin(months))
    join_keys = list(MONTHLY_FACT.columns)
    incoming_df = with_year_month(build_facts(offers_df, star, EXACT_RULES), star)
    if existing_df.isEmpty():
        warehouse.append(MONTHLY_FACT, incoming_df)
        return
    with scratch_table(incoming_df) as facts_df:
        duplicates_df = join_null_safe(existing_df, facts_df, join_keys, "left_semi")
        warehouse.append(
            MONTHLY_FACT,
            join_null_safe(facts_df, duplicates_df, join_keys, "left_anti"),
        )


def compute_regional_totals(star: Star) -> DataFrame:
    """Return control totals per month and region: fact count, distinct location count and total price."""
    group_keys = ("year", "month", "region")
    return (
        star.cells_with(*group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("offers").alias("facts"),
            F.count_distinct("location_key").alias("locations"),
            F.sum("price_sum").alias("price_sum"),
        )
    )


def absorb_facts(
    warehouse: Warehouse, star: Star, facts: DataFrame, batch: int
) -> None:
    """Aggregate `facts` by month and region using the dimensions of `star`, and upsert into `regional_measures`.

    Each row stores the ID of the last batch applied to it, so a retried batch isn't double-counted.
    """
    group_keys = ["year_month", "region"]
    incoming_df = (
        star.describe(facts, *group_keys)
        .groupBy(*group_keys)
        .agg(*build_fact_aggregates())
    )
    is_changed = F.bool_or(F.col("batch").isNull()) & ~F.max("batch").eqNullSafe(batch)
    merged_df = (
        warehouse.read(REGIONAL_MEASURES)
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*sum_measures(PARTIAL_SUMS), mean_rate(), is_changed.alias("is_changed"))
    )
    with scratch_table(
        merged_df.where("is_changed").withColumn("batch", F.lit(batch))
    ) as changed_df:
        warehouse.upsert(REGIONAL_MEASURES, changed_df, group_keys)
