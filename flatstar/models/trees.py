"""Decision trees trained on pre-aggregated counts.

Features are discretised into integer levels, so examples with the same levels and label aggregate into one weighted
row. The training data is scanned once, and the tree is fitted on a table bounded in size by the feature cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError
from flatstar.functions.numbers import clamp
from flatstar.sources.scratch import cached

# Levels range from -MAX_LEVEL to MAX_LEVEL; nulls map to the lowest level.
MAX_LEVEL = 60
# Limit label cardinality: every tree node holds a count per label in a single machine's memory.
MAX_LABELS = 500
_PARTITIONS = 8


def level(value: Column) -> Column:
    """Discretise `value` by rounding it to an integer and clamping it to the level range."""
    return clamp(F.rint(value.cast("double")), -MAX_LEVEL, MAX_LEVEL).cast("int")


def log_level(value: Column, levels_per_decade: int) -> Column:
    """Discretise a positive `value` on a log scale, with `levels_per_decade` levels per factor of ten."""
    return level(levels_per_decade * F.log10(value))


@dataclass(frozen=True)
class Tree:
    """A trained decision tree and its feature expressions."""

    features: Mapping[str, Column]
    pipeline: PipelineModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as the string column `output_col`."""
        indexer, *stages = self.pipeline.stages
        predictions_df = PipelineModel(stages).transform(
            df.withColumns(dict(self.features))
        )
        label = F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int"))
        return predictions_df.select(*df.columns, label.alias(output_col))


def train_tree(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    *,
    depth: int,
    min_leaf_share: float,
) -> Tree | None:
    """Train a decision tree to predict `label_col`, or return None if `train_df` is empty.

    Training is deterministic. Raises `DataQualityError` if there are more than `MAX_LABELS` distinct labels.
    """
    counts_df = (
        train_df.withColumns(dict(features)).groupBy(*features, label_col).count()
    )
    classifier = DecisionTreeClassifier(
        labelCol="label_index",
        weightCol="count",
        impurity="entropy",
        maxDepth=depth,
        maxBins=2 * MAX_LEVEL + 1,
        minWeightFractionPerNode=min_leaf_share,
        seed=0,
    )
    stages = [
        StringIndexer(
            inputCol=label_col,
            outputCol="label_index",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        classifier,
    ]
    with cached(
        counts_df.repartition(_PARTITIONS, *features).sortWithinPartitions(
            *features, label_col
        )
    ) as cached_df:
        num_labels = cached_df.select(label_col).distinct().count()
        if num_labels > MAX_LABELS:
            raise DataQualityError(
                f"{label_col} has {num_labels} values, but a tree can tell only {MAX_LABELS} apart"
            )
        return (
            Tree(features, Pipeline(stages=stages).fit(cached_df))
            if num_labels
            else None
        )
