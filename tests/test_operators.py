"""Test the generic operators against brute-force references, using tiny task sizes to force the large-group path."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatstar.operators.clipping import clipped_summary
from flatstar.operators.components import connected_components
from flatstar.operators.gathering import partition_small_groups
from flatstar.operators.neighbours import find_neighbouring_items
from flatstar.operators.numbering import number_rows
from flatstar.operators.quantiles import exact_median, exact_quantiles
from flatstar.operators.relational import TASK_ROWS, top_per_group
from flatstar.operators.salting import join_salted
from flatstar.operators.spatial import (
    cluster_by_distance,
    with_nearest_site,
    with_nearest_site_unbounded,
)
from tests.compare import assert_same_rows

LOCATION_SCHEMA = "key bigint, longitude double, latitude double"


def make_grouped_df(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "name string, rate double")


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def great_circle_km(a, b):
    def to_unit_vector(place):
        longitude, latitude = map(math.radians, place[1:])
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


@pytest.fixture
def places():
    """Return random locations, including points across the date line, near the pole and at identical coordinates."""
    uniform = random.Random(3).uniform
    positions = [(uniform(19, 20.5), uniform(52, 53)) for _ in range(90)]
    positions += [
        (sign * uniform(179.85, 180), uniform(0, 0.2)) for sign in (1, -1) * 6
    ]
    positions += [(uniform(-180, 180), uniform(89.85, 90)) for _ in range(12)] + [
        (19.5, 52.5)
    ] * 40
    return [(key, *position) for key, position in enumerate(positions)]


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 3])
def test_quantiles_are_exact(spark, task_rows):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(9, 0.3, 2001),
        "narrow": [*(5000 + 1e-5 * rng.random(300)), 5001],
        "copies": [7.0] * 500 + [1.0, 7.0000001, 1e12],
        "signed": [*rng.normal(0, 1, 40), 0.0, -0.0],
        "single": [3.0],
        None: [1.0, 2.0],
    }
    quantiles = {"least": 0.0, "p10": 0.1, "p50": 0.5, "greatest": 1.0}
    df = make_grouped_df(spark, groups).union(
        spark.sql("VALUES ('single', NULL), ('only null', NULL)")
    )
    result = exact_quantiles(df, ["name"], "rate", quantiles, task_rows=task_rows)
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())))
        for name, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected, 1e-14)


def test_median_without_interpolation_returns_lower_middle_value(spark):
    df = make_grouped_df(spark, {"a": [1, 2, 30, 40]})
    assert exact_median(df, [], "rate", "median", interpolate=False).collect() == [
        (4, 2.0)
    ]


def test_sigma_clipping_matches_iterative_reference(spark):
    rng = np.random.default_rng(2)
    groups = {
        "heavy tails": 8000 * np.exp(0.3 * rng.standard_t(2, 6000)),
        "within one bin": 5000 * np.exp(1e-5 * rng.standard_t(2, 500)),
        "peeled to copies": [100.0] * 300 + [101.0, 1000.0, 1e9],
        "equal": [0.1] * 7,
        "single": [4.0],
    }

    def sigma_clip(values):
        kept, iterations = np.array(values), 0
        while (
            np.ptp(kept)
            and (
                is_outlier := abs(np.log(kept) - np.log(kept).mean())
                > 3 * np.log(kept).std()
            ).any()
        ):
            kept = kept[~is_outlier]
            iterations = iterations + 1
        return len(values), len(kept), iterations, kept.mean(), kept.min(), kept.max()

    result = clipped_summary(make_grouped_df(spark, groups), ["name"], "rate", 3)
    assert_same_rows(
        result.collect(),
        [(name, *sigma_clip(values)) for name, values in groups.items()],
    )


def test_sigma_clipping_keeps_value_exactly_at_threshold(spark):
    df = make_grouped_df(
        spark, {str(value): [5000] * 9 + [value] for value in range(100, 4000, 100)}
    )
    assert {row.kept for row in clipped_summary(df, ["name"], "rate", 3).collect()} == {
        10
    }


def test_connected_components_handles_chains_stars_and_duplicate_edges(
    spark, written_plans
):
    chain = random.Random(4).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 460)),
        (-3, 2**60),
        (2**60, -3),
        (7, 7),
    ]
    result = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_same_rows(
        result.collect(),
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
    assert not any(
        "SinglePartition" in plan or "InPandas" in plan for _, plan in written_plans
    )


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 12])
def test_finds_neighbours_across_ranges_without_items(spark, task_rows):
    uniform = random.Random(5).uniform
    items = {
        "hot": sorted([*(uniform(0, 10) for _ in range(60)), 50.0, 99.0]),
        "small": [1.0, 2.0],
        "bare": [],
    }
    probes = [("hot", uniform(-5, 105)) for _ in range(120)] + [
        ("small", 1.5),
        ("bare", 0.0),
    ]
    points = [
        (name, position, position)
        for name, positions in items.items()
        for position in positions
    ]
    points += [(*probe, None) for probe in probes]
    points = spark.createDataFrame(points, "g string, position double, item double")

    def expected_neighbours(name, position):
        return [item for item in items[name] if item < position][-3:] + [
            i for i in items[name] if i > position
        ][:3]

    result = find_neighbouring_items(points, ["g"], 3, task_rows).select(
        "g", "position", F.sort_array("around.item")
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        (*probe, expected_neighbours(*probe)) for probe in probes
    )


def test_nearest_site_with_bounded_and_unbounded_search(spark, places):
    sites = [*places[:90:9], *places[90:114:5], *places[-3:]]
    places = [*places, (999, -60.0, -45.0)]
    nearest = {
        place[0]: min((great_circle_km(place, site), site[0]) for site in sites)
        for place in places
    }
    dfs = spark.createDataFrame(places, LOCATION_SCHEMA), spark.createDataFrame(
        sites, LOCATION_SCHEMA.replace("key", "site")
    )

    bounded_df = with_nearest_site(*dfs, "site", 15).select("key", "site")
    assert dict(bounded_df.collect()) == {
        key: site if km <= 15 else None for key, (km, site) in nearest.items()
    }
    unbounded_df = with_nearest_site_unbounded(*dfs, "site", 1000).select("key", "site")
    assert_same_rows(
        unbounded_df.collect(), [(key, site) for key, (_, site) in nearest.items()]
    )


def test_distance_clustering_matches_all_pairs_reference(spark, places):
    edges = [
        (a[0], b[0]) for a in places for b in places if great_circle_km(a, b) <= 10
    ]
    result = cluster_by_distance(
        spark.createDataFrame(places, LOCATION_SCHEMA), "key", 10
    )
    assert_same_rows(
        result.collect(),
        reference_connected_components(range(len(places)), edges).items(),
    )


def test_salted_join_returns_all_matches_and_distributes_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") >= 10_000, F.col("id"))
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (10_000, "cold"), (-1, "unused")], "key bigint, kind string"
    )
    joined_pdf = (
        join_salted(df, lookup_df, ["key"], "id")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(joined_pdf.id) == list(range(10_001)) and list(
        joined_pdf[joined_pdf.kind == "cold"].id
    ) == [10_000]
    assert joined_pdf.task.value_counts().max() < 3_500


def test_colocates_small_groups_and_isolates_hot_key(spark):
    df = spark.range(1000).withColumn(
        "key", F.when(F.col("id") >= 200, F.col("id") % 100)
    )
    small_df, large_df = partition_small_groups(df, ["key"], task_rows=50)
    assert sorted(row.id for row in large_df.collect()) == list(range(200))
    small_pdf = small_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        sorted(small_pdf.id) == list(range(200, 1000))
        and small_df.rdd.getNumPartitions() == 21
    )
    assert small_pdf.groupby("key").task.nunique().max() == 1


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    numbered_dfs = [
        number_rows(spark.range(3000, numPartitions=n), "n", ["id"], after=10)
        for n in (1, 7)
    ]
    first, second = (dict(df.collect()) for df in numbered_dfs)
    assert first == second and sorted(first) == list(range(11, 3011))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], ["id"], 3
    ).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out
