"""An asking price model that can be persisted and applied to later snapshots."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError
from flatstar.functions.housing import is_priced, price_per_m2
from flatstar.functions.numbers import clamp
from flatstar.models.evaluation import relative_error
from flatstar.operators.quantiles import exact_median
from flatstar.schemas import CITY_KEY_COLUMNS, Table
from flatstar.session import run_concurrently
from flatstar.sources.scratch import materialize
from flatstar.sources.warehouse import Warehouse
from flatstar.star.offers import transform_staged_offers

CATEGORICAL_FEATURES = ["offer_type", "market_label", "building", "storey"]
NUMERIC_FEATURES = ["flat_size", "town_size", "town_size_squared", "time"]

TOWN_EFFECTS = Table(
    "price_model_towns", {"city": "string", "region": "string", "town_effect": "double"}
)
TRAINING_STATS = Table(
    "price_model_training", {"year": "int", "offers": "bigint", "median_rate": "double"}
)

# The log-rate residual at which an offer's weight drops to 0.25, for each reweighting iteration.
# The first iteration measures residuals from the median rate, later ones from the previous fit's predictions.
ERROR_TOLERANCES = (1.5, 0.6)
# Shrinkage prior: each town effect is estimated as if the town had this many extra offers with zero residual.
TOWN_PRIOR_OFFERS = 1.5
# Maximum number of years over which the training year's trend is extrapolated.
TREND_YEARS = 3


@dataclass(frozen=True)
class PriceModel:
    """Linear regression of log price per square metre on flat features, plus a per-town effect.

    All offers are used, but Geman-McClure weights downweight outliers such as placeholder prices and typos.
    Features have low cardinality, so the regression is fitted on one weighted row per feature combination. Town
    effects are stored in a table to support any number of towns; unseen towns fall back on the population features.
    """

    pipeline: PipelineModel
    town_effects: DataFrame
    training: Row

    @classmethod
    def train(cls, staged_df: DataFrame, year: int, warehouse: Warehouse) -> PriceModel:
        """Train on the offers from `year` that have a price and an area, and save the model to `warehouse`."""
        train_df = (
            transform_staged_offers(staged_df)
            .where(is_priced() & (F.col("year") == year))
            .withColumn("rate", price_per_m2())
        )
        stats_df = materialize(exact_median(train_df, ["year"], "rate", "median_rate"))
        training_stats = stats_df.first()
        if training_stats is None:
            raise DataQualityError(
                f"no offer of {year} has a price and an area to learn from"
            )

        pipeline, town_effects_df = _fit(
            _with_features(train_df, year), training_stats.median_rate
        )
        save_tables = partial(
            warehouse.replace_all,
            {TOWN_EFFECTS: town_effects_df, TRAINING_STATS: stats_df},
        )
        save_pipeline = partial(
            pipeline.write().overwrite().save, _pipeline_path(warehouse)
        )
        run_concurrently(warehouse.spark, [save_tables, save_pipeline])
        return cls(pipeline, warehouse.read(TOWN_EFFECTS), training_stats)

    @classmethod
    def load(cls, warehouse: Warehouse) -> PriceModel:
        """Load the model that `train` saved to `warehouse`."""
        pipeline = PipelineModel.load(_pipeline_path(warehouse))
        return cls(
            pipeline,
            warehouse.read(TOWN_EFFECTS),
            warehouse.read(TRAINING_STATS).first(),
        )

    def predict(self, staged_df: DataFrame) -> DataFrame:
        """Return the `row_id`, repaired `area`, `price` and `predicted_price` of each offer with a positive area."""
        features_df = _with_features(
            transform_staged_offers(staged_df).where(F.col("area") > 0),
            self.training.year,
        )
        rate = F.exp(F.col("prediction") + F.coalesce("town_effect", F.lit(0.0)))
        # Round to the cent so results don't depend on floating-point summation order during training.
        rounded_rate = F.greatest(F.rint(100 * rate), F.lit(1)) / 100
        return (
            self.pipeline.transform(features_df)
            .join(self.town_effects, CITY_KEY_COLUMNS, "left")
            .select(
                "row_id",
                "area",
                "price",
                (F.col("area") * rounded_rate).alias("predicted_price"),
            )
        )

    def score(self, predictions_df: DataFrame) -> DataFrame:
        """Evaluate predictions against a baseline of area times the training year's median rate."""
        baseline_pred = F.col("area") * self.training.median_rate
        return relative_error(
            predictions_df.where(is_priced()),
            F.col("price"),
            F.col("predicted_price"),
            baseline_pred,
        )


def _fit(train_df: DataFrame, median_rate: float) -> tuple[PipelineModel, DataFrame]:
    """Fit the regression and estimate each town's effect as its weighted mean residual, shrunk towards zero."""
    feature_cols = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    stages = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES, outputCol="categories", numFeatures=512
        ),
        VectorAssembler(
            inputCols=["categories", *NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(weightCol="weight", solver="normal", regParam=1e-3),
    ]
    log_rate = F.log("price") - F.log("area")
    residual = log_rate - F.col("prediction")
    fitted_df = train_df.withColumn("prediction", F.log(F.lit(median_rate)))
    for tolerance in ERROR_TOLERANCES:
        weight = (1 + (residual / tolerance) ** 2) ** -2
        label = F.sum(weight * log_rate) / F.sum(weight)
        aggregated_df = materialize(
            fitted_df.groupBy(*feature_cols).agg(
                label.alias("label"), F.sum(weight).alias("weight")
            )
        )
        pipeline = Pipeline(stages=stages).fit(aggregated_df)
        fitted_df = train_df.join(
            pipeline.transform(aggregated_df).select(*feature_cols, "prediction"),
            feature_cols,
        )
    town_effect = F.sum(weight * residual) / (F.sum(weight) + TOWN_PRIOR_OFFERS)
    return pipeline, fitted_df.groupBy(*CITY_KEY_COLUMNS).agg(
        town_effect.alias("town_effect")
    )


def _with_features(offers_df: DataFrame, train_year: int) -> DataFrame:
    """Add feature columns, clamping numeric values to plausible ranges so outliers can't cause extreme predictions."""
    town_size = _rounded_log(
        clamp(F.col("population"), 500, 5_000_000), steps=3
    ) - math.log(50_000)
    elapsed_years = F.col("year") - train_year + F.coalesce("month", F.lit(6)) / 12
    return offers_df.withColumns(
        {
            "building": F.coalesce("property_type", F.lit("")),
            "storey": F.when(F.col("floor") == 0, "ground")
            .when(F.col("floor") > 4, "high")
            .otherwise("other"),
            "flat_size": _rounded_log(clamp(F.col("area"), 15, 300), steps=8),
            "town_size": town_size,
            "town_size_squared": town_size * town_size,
            "time": clamp(elapsed_years, -TREND_YEARS, TREND_YEARS),
        }
    )


def _rounded_log(value: Column, steps: int) -> Column:
    return F.rint(steps * F.log(value)) / steps


def _pipeline_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/price_model"
