"""Least-squares regressions on the fact table.

Spark aggregates the facts into moments in a single scan. NumPy then solves a system with one row per coefficient,
regardless of the number of facts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions.housing import AREA_REPAIR_LIMIT
from flatstar.functions.months import month_index
from flatstar.star.model import Star

# Below these thresholds, prices are treated as placeholders and areas as data entry errors.
MIN_VALID_PRICE = 10_000
MIN_VALID_AREA = 10

# Predictors are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10
_LOCATION_BLOCKS = 32


def hedonic_fits(star: Star, min_offers: int, first_year: int) -> DataFrame:
    """Regress log price on log area, log population, new-build status and month for each region.

    Months are indexed from January of `first_year`. Coefficients are null if there is no unique solution.
    """
    predictors = {
        "b_area": F.log("area"),
        "b_population": F.log("population"),
        "b_primary": (F.col("market_label") == "primary").cast("double"),
        "b_month": month_index(F.col("year") - first_year, F.col("month")).cast(
            "double"
        ),
    }
    variables = [*predictors, "log_price"]
    covariances = [
        F.covar_pop(*pair)
        for pair in itertools.combinations_with_replacement(variables, 2)
    ]
    fit = F.pandas_udf(_solve_moments_batch, "array<double>")("means", "covariances")
    return (
        star.facts_with("region", "population", "year", "month", "market_label")
        .where((F.col("price") >= MIN_VALID_PRICE) & (F.col("population") > 0))
        .where(F.col("area").between(MIN_VALID_AREA, AREA_REPAIR_LIMIT))
        .withColumns({**predictors, "log_price": F.log("price")})
        .groupBy("region")
        .agg(
            F.count("*").alias("offers"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(*covariances).alias("covariances"),
        )
        .where(F.col("offers") >= min_offers)
        .withColumn("fit", fit)
        .withColumns(
            {
                name: F.get("fit", index)
                for index, name in enumerate(["intercept", *predictors, "rmse"])
            }
        )
        .drop("means", "covariances", "fit")
    )


def fixed_effects_index(star: Star) -> DataFrame:
    """Compute a price index by regressing the log rate on location and month fixed effects.

    Location effects are eliminated from the normal equations block by block, leaving one equation per month.
    The first month is the base (100); months not connected to it through shared locations have a null index.
    """
    terms_schema = (
        "year_month int, other_month int, overlap double, excess double, offers bigint"
    )
    return (
        star.rates_with("location_key", "year_month")
        .groupBy("location_key", "year_month")
        .agg(F.count("*").alias("offers"), F.sum(F.log("rate")).alias("log_sum"))
        .withColumn(
            "block", F.pmod(F.xxhash64("location_key"), F.lit(_LOCATION_BLOCKS))
        )
        .groupBy("block")
        .applyInPandas(_month_equations, terms_schema)
        .groupBy("year_month", "other_month")
        .agg(*(F.sum(name).alias(name) for name in ("overlap", "excess", "offers")))
        .groupBy()
        .applyInPandas(
            _solve_months, "year_month int, offers bigint, price_index double"
        )
    )


def _solve_moments_batch(means: pd.Series, covariances: pd.Series) -> pd.Series:
    return pd.Series(list(map(_solve_moments, means, covariances)), dtype=object)


def _solve_moments(means: np.ndarray, upper_triangle: np.ndarray) -> list[float] | None:
    """Regress the last variable on the others and return the intercept, slopes and RMSE, or None if singular."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.abs(np.diag(cov_xx)))
    is_constant = stddevs <= _COLLINEARITY_TOLERANCE * np.abs(means[:-1])
    if (
        is_constant.any()
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs)).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    residual_variance = max(covariance[-1, -1] - slopes @ cov_xy, 0.0)
    return [means[-1] - slopes @ means[:-1], *slopes, np.sqrt(residual_variance)]


def _month_equations(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute one location block's contribution to the normal equations for the month effects.

    `overlap` measures how strongly two months are connected through shared locations. Diagonal entries also hold
    the month's `offers` and `excess`, the sum of its log rates after demeaning by location.
    """
    pivot_pdf = cells.pivot(
        index="location_key", columns="year_month", values=["offers", "log_sum"]
    ).fillna(0)
    months = pivot_pdf["offers"].columns
    offer_counts = pivot_pdf["offers"].to_numpy()
    log_sum = pivot_pdf["log_sum"].to_numpy()
    month_shares = offer_counts / offer_counts.sum(axis=1, keepdims=True)
    overlap = offer_counts.T @ month_shares
    demeaned_log_sum = log_sum.sum(axis=0) - log_sum.sum(axis=1) @ month_shares
    row_idx, col_idx = np.nonzero(overlap)
    return pd.DataFrame(
        {
            "year_month": months[row_idx],
            "other_month": months[col_idx],
            "overlap": overlap[row_idx, col_idx],
            "excess": np.diag(demeaned_log_sum)[row_idx, col_idx],
            "offers": np.diag(offer_counts.sum(axis=0))[row_idx, col_idx].astype(
                "int64"
            ),
        }
    )


def _solve_months(terms: pd.DataFrame) -> pd.DataFrame:
    monthly_pdf = terms.groupby("year_month", as_index=False)[
        ["offers", "excess"]
    ].sum()
    overlap = (
        terms.pivot(index="year_month", columns="other_month", values="overlap")
        .fillna(0)
        .to_numpy()
    )
    is_connected = np.arange(len(monthly_pdf)) == 0
    while (
        is_reachable := overlap[is_connected].any(axis=0)
    ).sum() > is_connected.sum():
        is_connected = is_reachable
    free_idx = np.flatnonzero(is_connected)[1:]
    effects = np.where(is_connected, 0.0, np.nan)
    normal_matrix = np.diag(monthly_pdf["offers"]) - overlap
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        monthly_pdf["excess"].to_numpy()[free_idx],
    )
    return monthly_pdf[["year_month", "offers"]].assign(
        price_index=100 * np.exp(effects)
    )
