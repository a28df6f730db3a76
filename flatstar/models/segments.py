"""Market segmentation of towns using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatstar.errors import FlatstarError
from flatstar.operators.quantiles import exact_median
from flatstar.sources.scratch import materialize_with_metric
from flatstar.star.model import Star

TOWN_KEY = ["region", "city"]
PROFILE_FEATURES = ["offers", "median_m2", "median_area"]

_SEEDS = range(20)
_MOST_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 0.005


def town_profiles(star: Star, min_offers: int) -> DataFrame:
    """Compute `PROFILE_FEATURES` for each town that has at least `min_offers` facts with a price and an area."""
    unpivoted_df = star.rates_with(*TOWN_KEY).unpivot(
        TOWN_KEY, ["rate", "area"], "trait", "value"
    )
    medians_df = exact_median(
        unpivoted_df, [*TOWN_KEY, "trait"], "value", "median"
    ).where(F.col("offers") >= min_offers)
    return (
        medians_df.groupBy(*TOWN_KEY, "offers")
        .pivot("trait", ["rate", "area"])
        .max("median")
        .toDF(*TOWN_KEY, *PROFILE_FEATURES)
    )


def segment_towns(profiles_df: DataFrame, num_segments: int) -> DataFrame:
    """Add each town's `segment`, numbered from 1 (cheapest) to `num_segments` (most expensive).

    Towns are clustered on their log-transformed, standardised features. Fewer segments are returned only if
    there are fewer distinct town profiles.
    """
    moments = F.array(
        *(
            F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name)))
            for name in PROFILE_FEATURES
        )
    )
    towns_df, feature_stats = materialize_with_metric(profiles_df, moments)
    num_segments = (
        towns_df.select(*PROFILE_FEATURES).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return towns_df.withColumn("segment", F.lit(1))

    z_scores = {
        f"z_{name}": (F.log(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
    }
    features_df = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(towns_df.withColumns(z_scores))
    clustered_df = _cluster(features_df.sortWithinPartitions(*TOWN_KEY), num_segments)
    price_window = Window.orderBy(F.avg("median_m2"), "cluster")
    segment_ids_df = clustered_df.groupBy("cluster").agg(
        F.row_number().over(price_window).alias("segment")
    )
    return clustered_df.join(segment_ids_df, "cluster").select(
        *profiles_df.columns, "segment"
    )


def _cluster(features_df: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means, retrying with a different seed if any cluster is empty."""
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MOST_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="cluster",
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= _MOST_ITERATIONS:
            raise FlatstarError(
                f"k-means did not settle in {_MOST_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df)
    raise FlatstarError(
        f"k-means found no {num_clusters} occupied segments in {len(_SEEDS)} attempts"
    )
