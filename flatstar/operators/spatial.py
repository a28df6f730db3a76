"""Spherical distance joins, implemented as equi-joins on grid cells.

The grid uses 3D Cartesian coordinates rather than a map projection. Euclidean distance never exceeds
great-circle distance, so no matches are missed near the poles or the antimeridian. All inputs must have
`longitude` and `latitude` columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from flatstar.operators.components import connected_components
from flatstar.operators.relational import join_null_safe, union_all
from flatstar.sources.scratch import materialize, materialize_with_metric

_CELL_KEY = ["cell_x", "cell_y", "cell_z"]
_SITE_POSITION = {"longitude": "site_longitude", "latitude": "site_latitude"}
_RADIUS_GROWTH_FACTOR = 4


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    radius_km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct `points` with the `key` of the nearest site within `radius_km`, or null if there is none.

    Only sites that match on the `on` columns are considered. Ties are broken by the lowest key.
    """
    side_km = 1.01 * radius_km
    unique_sites = sites.groupBy(*on, *_SITE_POSITION).agg(F.min(key).alias(key))
    site_cells = _explode_to_nearby_cells(
        _with_cell(unique_sites, side_km), reach=1
    ).withColumnsRenamed(_SITE_POSITION)
    candidate = F.when(
        _site_distance_km() <= radius_km, F.struct(_site_distance_km(), key)
    )
    return (
        join_null_safe(
            _with_cell(points, side_km), site_cells, [*on, *_CELL_KEY], "left"
        )
        .groupBy(*points.columns)
        .agg(F.min(candidate)[key].alias(key))
    )


def with_nearest_site_unbounded(
    points: DataFrame, sites: DataFrame, key: str, initial_radius_km: float
) -> DataFrame:
    """Apply `with_nearest_site` with no distance limit, expanding the search radius only for unmatched points."""
    matched_dfs, radius_km = [], initial_radius_km
    while True:
        result = with_nearest_site(points, sites, key, radius_km)
        result, unmatched_count = materialize_with_metric(
            result, F.count_if(F.col(key).isNull())
        )
        if not unmatched_count or radius_km > math.pi * EARTH_RADIUS_KM:
            return union_all([*matched_dfs, result])
        matched_dfs.append(result.where(F.col(key).isNotNull()))
        points = result.where(F.col(key).isNull()).drop(key)
        radius_km *= _RADIUS_GROWTH_FACTOR


def cluster_by_distance(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Return each point's `key` and `component`, the lowest key reachable through neighbours within `radius_km`.

    Cells are small enough that all points in a cell are neighbours. The graph therefore has one node per cell,
    and a single neighbour in another cell is enough to add an edge, so point pairs are never materialized.
    """
    point_cells = _with_cell(
        points.select(key, *_SITE_POSITION), side_km=0.55 * radius_km
    )
    cell_nodes = point_cells.groupBy(*_CELL_KEY).agg(F.min(key).alias("node"))
    point_nodes = materialize(point_cells.join(cell_nodes, _CELL_KEY))
    sites = point_nodes.withColumnsRenamed(
        {**_SITE_POSITION, "node": "site_node"}
    ).drop(key, *_CELL_KEY)
    other_cells = point_nodes.where(F.col(key) == F.col("node")).select(
        *_CELL_KEY, F.col("node").alias("other")
    )
    edges = (
        _explode_to_nearby_cells(point_nodes, reach=2)
        .join(other_cells, _CELL_KEY)
        .where(F.col("node") < F.col("other"))
        .join(
            sites,
            (F.col("other") == F.col("site_node")) & (_site_distance_km() <= radius_km),
            "left_semi",
        )
    )
    components = connected_components(edges.select("node", "other"))
    return point_nodes.join(components, "node", "left").select(
        key, F.coalesce("component", "node").alias("component")
    )


def _site_distance_km() -> Column:
    return distance_km(*map(F.col, (*_SITE_POSITION, *_SITE_POSITION.values())))


def _with_cell(points: DataFrame, side_km: float) -> DataFrame:
    position = cartesian_km(F.col("longitude"), F.col("latitude"))
    return points.withColumns(
        {axis: F.floor(km / side_km) for axis, km in zip(_CELL_KEY, position)}
    )


def _explode_to_nearby_cells(points: DataFrame, reach: int) -> DataFrame:
    """Replicate each point to every cell within `reach` cells of its own along each axis."""
    for axis in _CELL_KEY:
        points = points.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - reach, F.col(axis) + reach))
        )
    return points
