"""Test area reviews and location matching."""

from datetime import timedelta

import numpy as np

from flatstar.cleansing import queries
from flatstar.schemas import AREA_REVIEWS, DIM_LOCATION, STAGED_OFFERS
from tests.builders import NOON, add_parquet_file, location, offers


def test_applies_latest_valid_review(spark, tmp_path, warehouse):
    later = NOON + timedelta(hours=1)
    reviews = [
        (1, NOON, "keep", None),
        (1, later, "unsure", None),
        (2, NOON, "drop", None),
        (2, NOON, "correct", 42.5),
        (3, later, "drop", None),
        (3, NOON, "keep", None),
        (4, NOON, "correct", 0.0),
        (4, NOON, "Keep", None),
        (77, NOON, None, None),
    ]
    add_parquet_file(
        tmp_path, STAGED_OFFERS, offers(*[dict(area=4223.0)] * 4, dict(area=None))
    )
    add_parquet_file(
        tmp_path,
        AREA_REVIEWS,
        [(review_id, *review) for review_id, review in enumerate(reviews, 1)],
    )
    assert sorted(
        queries.apply_area_reviews(spark, tmp_path, warehouse.root).collect()
    ) == [
        (1, 4223.0, "kept", 1),
        (2, 42.5, "corrected", 4),
        (4, 42.23, "repaired", None),
        (5, None, "typed", None),
    ]
    assert [
        row.row_id for row in warehouse.read(queries.UNKNOWN_OFFER_REVIEWS).collect()
    ] == [77]


def test_review_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    rows = offers(
        *[dict(area=4500.0)] * 401,
        dict(area=4500.5),
        dict(area=1500.0),
        dict(area=None)
    )
    samples = []
    for name, batches in (
        ("forwards", [rows]),
        ("shuffled", [rows[:200:-1], rows[200::-1]]),
    ):
        add_parquet_file(tmp_path / name, AREA_REVIEWS, [(1, 401, NOON, None, None)])
        for batch in batches:
            add_parquet_file(tmp_path / name, STAGED_OFFERS, batch)
        samples.append(
            sorted(queries.area_review_sample(spark, tmp_path / name).collect())
        )
    assert samples[0] == samples[1]

    *ambiguous_rows, outlier = samples[0]
    sampled_ids = [row.row_id for row in ambiguous_rows]
    assert outlier == ("Pomerania", "outlier", 1, 402, 4500.5, 1, 1.0)
    assert [(row.draw, row.candidates, row.weight) for row in ambiguous_rows] == [
        (draw, 400, 8.0) for draw in range(1, 51)
    ]
    assert (
        sampled_ids == sorted(set(sampled_ids))
        and max(sampled_ids) <= 400
        and 120 <= np.mean(sampled_ids) <= 280
    )


def test_nearby_name_match_takes_precedence_over_nearest_town(spark, tmp_path):
    def make_coordinates(latitude):
        return dict(longitude=20.0, latitude=latitude)

    towns = [
        location(1, city="Łódź", **make_coordinates(54.0)),
        location(2, city="Łódź", **make_coordinates(52.0)),
        location(3, **make_coordinates(52.1)),
    ]
    offer_locations = [("LODZ", 52.1), ("Lotz", 52.11), ("Łódź", 53.0)]
    add_parquet_file(
        tmp_path, DIM_LOCATION, [*towns, location(4, **make_coordinates(52.1))]
    )
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(
            *(
                dict(city_name=name, **make_coordinates(latitude))
                for name, latitude in offer_locations
            )
        ),
    )
    matches_df = queries.resolve_locations(spark, tmp_path).select(
        "city_name", "location_key", "method"
    )
    assert sorted(matches_df.collect()) == [
        ("LODZ", 2, "name"),
        ("Lotz", 3, "position"),
        ("Łódź", None, "none"),
    ]
