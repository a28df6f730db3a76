"""Trends, indices and forecasts of the median price per square metre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatstar.functions.months import index_year_month, month_index
from flatstar.operators.quantiles import exact_median
from flatstar.sources.scratch import materialize
from flatstar.star.model import Star

STRATUM = ("region", "market_label", "rooms_category")


def regional_trends(star: Star) -> DataFrame:
    """Compare each region's monthly median with earlier months, using range frames to account for missing months."""
    region_window = Window.partitionBy("region").orderBy(_period())

    def moving_average(start_offset: int, end_offset: int) -> Column:
        return F.avg("median_m2").over(
            region_window.rangeBetween(start_offset, end_offset)
        )

    return _regional_medians(star).withColumns(
        {
            "vs_last_month": F.try_divide("median_m2", moving_average(-1, -1)),
            "vs_last_year": F.try_divide("median_m2", moving_average(-12, -12)),
            "moving_m2": moving_average(-2, 0),
            "offers_to_date": F.sum("offers").over(
                Window.partitionBy("region", "year").orderBy("month")
            ),
        }
    )


def fixed_mix_index(star: Star, base_year: int) -> DataFrame:
    """Compute a Laspeyres index from monthly median rates per `STRATUM`, weighted by base-year offer counts.

    `coverage` is the share of base-year offers whose stratum has offers in the given month.
    """
    # Duplicate base-year rows under a null month so that one pass computes both monthly and base-year medians.
    months = F.when(
        F.col("year") == base_year, F.array("month", F.lit(None))
    ).otherwise(F.array("month"))
    rates = star.rates_with(*STRATUM, "year", "month").withColumn(
        "month", F.explode(months)
    )
    medians = materialize(
        exact_median(rates, [*STRATUM, "year", "month"], "rate", "median_m2")
    )
    base = medians.where(F.col("month").isNull()).select(
        *STRATUM, F.col("offers").alias("weight"), F.col("median_m2").alias("base_m2")
    )
    weight = F.col("weight")
    total_weight = base.agg(F.sum("weight")).scalar()
    index = 100 * F.try_divide(
        F.sum(weight * F.col("median_m2")), F.sum(weight * F.col("base_m2"))
    )
    return (
        medians.where(F.col("month").isNotNull())
        .join(base, list(STRATUM), "left")
        .groupBy("year", "month")
        .agg(
            F.count(weight).alias("strata"),
            index.alias("price_index"),
            F.sum(weight).alias("coverage"),
        )
        .withColumn(
            "coverage", F.coalesce(F.col("coverage") / total_weight, F.lit(0.0))
        )
    )


def trend_forecast(star: Star, months_ahead: int, min_months: int) -> DataFrame:
    """Forecast each region's median rate beyond the latest month in the data, assuming a constant growth rate.

    The trend is a least-squares fit to the logarithms of the monthly medians, weighted by offer count.
    """
    monthly = materialize(_regional_medians(star).withColumn("period", _period()))
    latest_period = monthly.agg(F.max("period")).scalar()
    x = (F.col("period") - F.col("latest")).cast("double")
    y = F.log("median_m2")

    def weighted_avg(value: Column) -> Column:
        return F.sum(F.col("offers") * value) / F.sum("offers")

    slope = F.try_divide(
        weighted_avg(x * y) - weighted_avg(x) * weighted_avg(y),
        weighted_avg(x * x) - weighted_avg(x) ** 2,
    )
    return (
        monthly.withColumn("latest", latest_period)
        .groupBy("region", "latest")
        .agg(
            F.count("*").alias("months"),
            slope.alias("slope"),
            (weighted_avg(y) - slope * weighted_avg(x)).alias("level"),
        )
        .where(F.col("months") >= min_months)
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead), F.lit(1)))
        )
        .select(
            "region",
            index_year_month(F.col("latest") + F.col("ahead")).alias("year_month"),
            F.exp(F.col("level") + F.col("slope") * F.col("ahead")).alias(
                "forecast_m2"
            ),
            F.exp("slope").alias("monthly_factor"),
        )
    )


def _regional_medians(star: Star) -> DataFrame:
    group_cols = ["region", "year", "month"]
    return exact_median(star.rates_with(*group_cols), group_cols, "rate", "median_m2")


def _period() -> Column:
    return month_index(F.col("year"), F.col("month"))
