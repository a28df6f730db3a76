"""Model evaluation against a baseline on a holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.schemas import Table
from flatstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores",
    {
        "name": "string",
        "metric": "string",
        "held_out": "bigint",
        "model": "double",
        "baseline": "double",
    },
    partition_by="name",
)


def accuracy(
    holdout_df: DataFrame, label: Column, model_pred: Column, baseline_pred: Column
) -> DataFrame:
    """Return one row with the accuracy of the model and of the baseline."""
    return _scores(
        holdout_df,
        "accuracy",
        *(F.avg((pred == label).cast("int")) for pred in (model_pred, baseline_pred)),
    )


def relative_error(
    holdout_df: DataFrame, label: Column, model_pred: Column, baseline_pred: Column
) -> DataFrame:
    """Return one row with the median relative error of the model and of the baseline, to within 0.01% in rank."""
    median_errors = (
        F.percentile_approx(F.abs(pred - label) / label, 0.5)
        for pred in (model_pred, baseline_pred)
    )
    return _scores(holdout_df, "median_relative_error", *median_errors)


def report_scores(warehouse: Warehouse, model_name: str, scores_df: DataFrame) -> None:
    """Overwrite the model's partition of `model_scores` and log the new scores."""
    warehouse.replace_partition(MODEL_SCORES, model_name, scores_df)
    stored_row = warehouse.read(MODEL_SCORES).where(F.col("name") == model_name).first()
    log.info(
        "%s: %s over %d held-out rows is %s, against %s for the baseline", *stored_row
    )


def _scores(
    holdout_df: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    return holdout_df.agg(
        F.lit(metric), F.count("*"), model_score, baseline_score
    ).toDF("metric", "held_out", "model", "baseline")
