"""Production pipeline that loads only offers passing all checks and records an outcome for every offer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.cleansing.reviews import with_review_decisions
from flatstar.cleansing.towns import PLACE_COLUMNS, match_towns
from flatstar.errors import DataQualityError
from flatstar.functions.months import month_number
from flatstar.operators.salting import join_salted
from flatstar.plans.build import control_totals
from flatstar.quality.rules import check_fact, check_staging
from flatstar.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_MARKET,
    DIMENSIONS,
    MONTHLY_FACT,
    STAGED_OFFERS,
    CITY_KEY_COLUMNS,
    Table,
)
from flatstar.session import run_concurrently
from flatstar.sources.findings import report_findings
from flatstar.sources.scratch import materialize, materialize_with_metric
from flatstar.sources.warehouse import Warehouse
from flatstar.star.dimensions import Geography
from flatstar.star.merge import extend_dimensions, with_dimension_keys
from flatstar.star.model import Star
from flatstar.star.offers import transform_staged_offers

DROPPED = "dropped"
TOO_WIDE = "too_wide"
BAD_MONTH = "bad_month"
HELD = "held"
REPEAT = "repeat"
LOADED = "loaded"

QUARANTINE = Table("quarantined_offers", {**STAGED_OFFERS.columns, "outcome": "string"})
HELD_OFFERS = Table("held_offers", STAGED_OFFERS.columns)
_OUTCOME_FACT_COLUMNS = {
    "city": "string",
    "region": "string",
    "area": "double",
    "price": "double",
}
OFFER_OUTCOMES = Table(
    "offer_outcomes", {"row_id": "bigint", "outcome": "string", **_OUTCOME_FACT_COLUMNS}
)


def load_curated(
    warehouse: Warehouse,
    staged: DataFrame,
    reviews: DataFrame,
    locations: DataFrame,
    geography: Geography = Geography(),
    strict: bool = False,
) -> DataFrame:
    """Rebuild the star schema, seeded with `locations`, and return the `outcome` of every offer.

    Offers dropped in review are excluded. Those with an overlong label or an unparseable month go to
    `quarantined_offers`, and those whose area relies on the repair heuristic go to `held_offers`. The rest are
    matched to stored towns, deduplicated and loaded. Results are reported in `load_totals` and `validation_summary`.
    Raises `DataQualityError` if the fact table is empty or, before loading, if `strict` is set and a label is too long.
    """
    outcome = F.col("outcome")
    screened, too_wide_count = materialize_with_metric(
        _screen_offers(staged, reviews), F.count_if(outcome == TOO_WIDE)
    )
    excluded = materialize(screened.where(outcome.isNotNull()))
    report = partial(report_findings, warehouse)
    side_outputs = [
        partial(
            report,
            QUARANTINE,
            excluded.where(outcome.isin(TOO_WIDE, BAD_MONTH)),
            "offers are quarantined",
        ),
        partial(
            report,
            HELD_OFFERS,
            excluded.where(outcome == HELD),
            "offers wait for a review of their area",
        ),
    ]
    valid_offers = screened.where(outcome.isNull())
    towns, *_ = run_concurrently(
        warehouse.spark,
        [partial(_resolve_towns, valid_offers, locations), *side_outputs],
    )
    if strict and too_wide_count:
        raise DataQualityError(
            f"{too_wide_count} offers have an overlong label; see {warehouse.path(QUARANTINE)}"
        )

    resolved_offers = valid_offers.join(towns, PLACE_COLUMNS).drop(
        "city_name", "voivodeship"
    )
    loaded = _load(
        warehouse,
        transform_staged_offers(resolved_offers, area="reviewed_area"),
        locations,
        geography,
    )
    outcomes = loaded.unionByName(excluded.select("row_id", "outcome"), True)
    checks = check_staging(staged).union(check_fact(Star(warehouse.read)))
    totals = control_totals(
        warehouse, (*DIMENSIONS, MONTHLY_FACT, QUARANTINE, HELD_OFFERS)
    )
    reports = {
        Table.like("validation_summary", checks): checks,
        Table.like("load_totals", totals): totals,
    }
    warehouse.replace_all({OFFER_OUTCOMES: outcomes, **reports})
    return warehouse.read(OFFER_OUTCOMES)


def _screen_offers(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `reviewed_area` and `outcome` to `staged`. The outcome is null for offers that should be loaded."""
    market_width = DIM_MARKET.widths["market_label"]
    month_width = DIM_DATE.widths["month_label"]
    outcome = (
        F.when(F.col("source") == "dropped", DROPPED)
        .when(
            (F.length("market") > market_width) | (F.length("month") > month_width),
            TOO_WIDE,
        )
        .when(month_number("month").isNull(), BAD_MONTH)
        .when(F.col("source") == "repaired", HELD)
    )
    return with_review_decisions(staged, reviews).select(
        *staged.columns, "reviewed_area", outcome.alias("outcome")
    )


def _resolve_towns(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Map each staged place to the `city` and `region` of its matching town, falling back to the staged values."""
    matched = match_towns(staged, locations).join(
        locations.select("location_key", *CITY_KEY_COLUMNS), "location_key", "left"
    )
    city = F.coalesce("city", "city_name")
    region = F.coalesce("region", "voivodeship")
    return materialize(
        matched.select(*PLACE_COLUMNS, city.alias("city"), region.alias("region"))
    )


def _load(
    warehouse: Warehouse, offers: DataFrame, locations: DataFrame, geography: Geography
) -> DataFrame:
    """Write the star schema and return each offer with its fact, marked as the first occurrence or a duplicate."""
    # Truncate the fact table first so an interrupted run can't leave old facts referencing new dimension members.
    warehouse.truncate(MONTHLY_FACT)
    truncate_tasks = (
        partial(warehouse.truncate, table)
        for table in DIMENSIONS
        if table is not DIM_LOCATION
    )
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, DIM_LOCATION, locations), *truncate_tasks],
    )
    extend_dimensions(warehouse, offers, geography)

    star = Star(warehouse.read)
    with_keys = materialize(
        with_dimension_keys(offers, star).select("row_id", *MONTHLY_FACT.columns)
    )
    lineage_aggs = F.min("row_id").alias("first_row_id"), F.count("*").alias("offers")
    facts = materialize(with_keys.groupBy(*MONTHLY_FACT.columns).agg(*lineage_aggs))
    if not warehouse.replace(MONTHLY_FACT, facts):
        raise DataQualityError("the fact is empty: no staged offer passes the checks")
    # A unique offer is always the first occurrence, so only join facts that come from multiple offers.
    with_facts = join_salted(
        with_keys,
        facts.where(F.col("offers") > 1),
        list(MONTHLY_FACT.columns),
        "row_id",
        "left",
    )
    outcome = F.when(
        F.col("row_id") == F.coalesce("first_row_id", "row_id"), LOADED
    ).otherwise(REPEAT)
    return star.describe(with_facts, *CITY_KEY_COLUMNS).withColumn("outcome", outcome)
