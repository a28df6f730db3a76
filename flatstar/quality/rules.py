"""Post-load data quality rules. All rules for a table are evaluated in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.housing import AREA_REPAIR_LIMIT, MANY_ROOMS
from flatstar.functions.months import month_number
from flatstar.operators.relational import sum_or_zero
from flatstar.schemas import DIM_MARKET, FACT
from flatstar.star.model import Star


def check_staging(staged_df: DataFrame) -> DataFrame:
    """Evaluate the null, range and format rules on the staging table."""
    violations = {
        "staged_price": F.col("price") <= 0,
        "staged_area_null": F.col("area").isNull(),
        "staged_floor_null": F.col("floor").isNull(),
        "staged_type_null": F.col("offer_type_of_building").isNull(),
        "staged_area_range": _area_out_of_range(),
        "staged_rooms": F.col("rooms") > MANY_ROOMS,
        "staged_month": month_number("month").isNull(),
        "staged_market_width": F.length("market") > DIM_MARKET.widths["market_label"],
    }
    return _evaluate_rules(
        staged_df,
        F.count("*"),
        {rule: F.count_if(condition) for rule, condition in violations.items()},
    )


def check_fact(star: Star) -> DataFrame:
    """Evaluate the range, foreign key and uniqueness rules on the fact table."""
    row_count = F.col("count")
    failure_counts = {
        "fact_price": F.when(F.col("price") <= 0, row_count),
        "fact_area": F.when(_area_out_of_range(), row_count),
        "fact_keys": F.when(F.col("unknown_keys") != "", row_count),
        "fact_repeats": row_count - 1,
    }
    distinct_df = star.with_key_checks(star.fact.groupBy(*FACT.columns).count())
    return _evaluate_rules(
        distinct_df,
        sum_or_zero(row_count),
        {rule: sum_or_zero(count) for rule, count in failure_counts.items()},
    )


def _area_out_of_range() -> Column:
    return (F.col("area") <= 0) | (F.col("area") > AREA_REPAIR_LIMIT)


def _evaluate_rules(
    df: DataFrame, checked_count: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    """Return one result row per rule. An empty table fails every rule, because an empty load counts as a failure."""
    counts_df = df.agg(
        checked_count.alias("checked"),
        *(count.alias(rule) for rule, count in failure_counts.items()),
    )
    passed = (F.col("failed") == 0) & (F.col("checked") > 0)
    results_df = counts_df.unpivot("checked", list(failure_counts), "rule", "failed")
    return results_df.select("rule", "checked", "failed", passed.alias("passed"))
