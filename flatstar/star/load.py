"""Initial load of the star schema from staging."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.cleansing.spellings import with_canonical_spellings
from flatstar.errors import DataQualityError
from flatstar.operators.relational import union_all
from flatstar.schemas import (
    DIMENSIONS,
    FACT_MAX_KEYS,
    FACT_KEYS,
    MONTHLY_FACT,
    STAR_TABLES,
    Dimension,
    Table,
)
from flatstar.session import run_concurrently
from flatstar.sources.findings import report_findings
from flatstar.sources.warehouse import Warehouse
from flatstar.star.dimensions import Geography, build_dimension
from flatstar.star.facts import LOOSE_RULES, LookupRules, build_facts, with_year_month
from flatstar.star.model import Star
from flatstar.star.offers import transform_staged_offers, get_undated_rows

UNDATED_OFFERS = "undated_offers"
OVERLONG_LABELS = Table(
    "overlong_labels",
    {
        "dimension": "string",
        "attribute": "string",
        "max_width": "int",
        "label": "string",
    },
)


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading the star schema.

    Attributes:
        geography: the country and its capitals.
        rules: how offers are matched to dimension members.
        overwrite: truncate the fact and dimension tables first. Otherwise non-empty tables are skipped.
        strict_months: fail if a month name can't be parsed. Otherwise such offers are only quarantined.
        strict_widths: fail if a label exceeds its declared column width. Otherwise it is loaded and reported.
        ignore_case: load labels that differ only in case as one member, using the most frequent spelling.
    """

    geography: Geography = Geography()
    rules: LookupRules = LOOSE_RULES
    overwrite: bool = False
    strict_months: bool = False
    strict_widths: bool = False
    ignore_case: bool = False


def load_star(
    warehouse: Warehouse, staged: DataFrame, options: LoadOptions = LoadOptions()
) -> Star:
    """Load any empty dimensions from `staged`, then the fact table if it is empty, and return the stored star.

    The load is idempotent. A partially written table counts as empty, so a rerun resumes after a failure
    and adds nothing after a success. Raises `DataQualityError` if the fact table ends up empty.
    """
    offers = transform_staged_offers(
        with_canonical_spellings(staged) if options.ignore_case else staged
    )
    quarantine_undated = partial(
        _quarantine_undated_offers, warehouse, staged, options.strict_months
    )
    if options.strict_months:
        quarantine_undated()
    if options.strict_widths:
        candidate_star = Star(
            lambda dimension: build_dimension(offers, dimension, options.geography)
        )
        report_findings(
            warehouse,
            OVERLONG_LABELS,
            overlong_labels(candidate_star),
            "labels are too long",
            strict=True,
        )
    if options.overwrite:
        # Truncate the fact table first, so that a failure can't leave old facts referencing new members.
        warehouse.truncate(MONTHLY_FACT)
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.truncate, table) for table in DIMENSIONS],
        )

    def load_dimension(dimension: Dimension) -> None:
        warehouse.fill_if_empty(
            dimension, lambda: build_dimension(offers, dimension, options.geography)
        )

    run_concurrently(
        warehouse.spark,
        [partial(load_dimension, dimension) for dimension in DIMENSIONS],
    )
    dimensions = Star(warehouse.read)

    def load_fact() -> int | None:
        return warehouse.fill_if_empty(
            MONTHLY_FACT,
            lambda: with_year_month(
                build_facts(offers, dimensions, options.rules), dimensions
            ),
        )

    quality_checks = [partial(_report_overlong_labels, warehouse, dimensions)]
    if not options.strict_months:
        quality_checks.append(quarantine_undated)
    facts_written, *_ = run_concurrently(warehouse.spark, [load_fact, *quality_checks])
    if facts_written == 0:
        raise DataQualityError(
            "the fact is empty: no staged offer matches a member of every dimension"
        )
    return Star(warehouse.read)


def copy_star(
    star: Star, warehouse: Warehouse, tables: Iterable[Table] = STAR_TABLES
) -> None:
    """Copy tables from `star` into a warehouse, skipping target tables that already contain rows."""

    def prepare_facts() -> DataFrame:
        store_max_keys(warehouse, star.fact)
        return with_year_month(star.fact, star)

    def copy_table(table: Table) -> None:
        warehouse.fill_if_empty(
            table,
            prepare_facts if table is MONTHLY_FACT else partial(star.table, table),
        )

    run_concurrently(warehouse.spark, [partial(copy_table, table) for table in tables])


def store_max_keys(warehouse: Warehouse, facts: DataFrame) -> None:
    """Store the maximum of each foreign key in `facts`, so that later loads avoid a full fact table scan."""
    warehouse.replace(
        FACT_MAX_KEYS, facts.agg(*(F.max(key).alias(key) for key in FACT_KEYS))
    )


def overlong_labels(star: Star) -> DataFrame:
    """Return the dimension labels that exceed their declared column width."""

    def unpivot_labels(dimension: Dimension) -> DataFrame:
        labels = star.table(dimension).unpivot(
            [], list(dimension.widths), "attribute", "label"
        )
        widths = F.create_map(
            *(F.lit(part) for entry in dimension.widths.items() for part in entry)
        )
        return labels.withColumns(
            {
                "dimension": F.lit(dimension.name),
                "max_width": widths[F.col("attribute")],
            }
        )

    return (
        union_all(map(unpivot_labels, DIMENSIONS))
        .where(F.length("label") > F.col("max_width"))
        .distinct()
    )


def _quarantine_undated_offers(
    warehouse: Warehouse, staged: DataFrame, strict: bool
) -> None:
    report_findings(
        warehouse,
        UNDATED_OFFERS,
        get_undated_rows(staged),
        "offers have an unreadable month",
        strict=strict,
    )


def _report_overlong_labels(warehouse: Warehouse, star: Star) -> None:
    report_findings(
        warehouse,
        OVERLONG_LABELS,
        overlong_labels(star),
        "overlong labels were loaded uncut",
    )
