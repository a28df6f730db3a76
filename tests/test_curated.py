"""Tests for the production load, using synthetic offers that cover each outcome."""

import pytest

from flatstar.errors import DataQualityError
from flatstar.plans import curated
from flatstar.plans.queries import curated_warehouse_load
from flatstar.schemas import (
    AREA_REVIEWS,
    CITY_STATUSES,
    DIM_LOCATION,
    DIMENSIONS,
    FACT,
    STAGED_OFFERS,
    STAR_TABLES,
)
from tests.builders import NOON, add_parquet_file, location, offers
from tests.compare import assert_same_rows

GDYNIA = ("Gdynia", "Pomerania")
NO_FACT = (None, None, None, None)
REVIEWS = [
    (1, 2, NOON, "correct", 40.0),
    (2, 3, NOON, "keep", None),
    (3, 4, NOON, "drop", None),
]
CASES = [
    (dict(city_name="GDYNIA"), "loaded", *GDYNIA, 40.0, 300000.0),
    (dict(month="jan", area=4000.0), "repeat", *GDYNIA, 40.0, 300000.0),
    (dict(area=2000.0), "loaded", *GDYNIA, 2000.0, 300000.0),
    (dict(market="m" * 17), "dropped", *NO_FACT),
    (dict(month="m" * 17), "too_wide", *NO_FACT),
    (dict(month="13", area=4000.0), "bad_month", *NO_FACT),
    (dict(area=1500.5), "held", *NO_FACT),
    (
        dict(city_name="Ełk", longitude=22.0, area=None, rooms=4),
        "loaded",
        "Ełk",
        "Pomerania",
        None,
        300000.0,
    ),
    (
        dict(city_name="Ełk", longitude=22.1, area=None, rooms=7),
        "repeat",
        "Ełk",
        "Pomerania",
        None,
        300000.0,
    ),
]


def write_staged_offers(source_dir, overrides):
    add_parquet_file(source_dir, STAGED_OFFERS, offers(*overrides))
    add_parquet_file(source_dir, AREA_REVIEWS, REVIEWS)
    add_parquet_file(
        source_dir,
        DIM_LOCATION,
        [location(7, city="Gdynia", region="Pomerania", longitude=18.5, latitude=54.5)],
    )
    add_parquet_file(source_dir, CITY_STATUSES, [("Ełk", 2, "Regional capital")])
    return source_dir


def test_every_offer_is_accounted_for(spark, tmp_path, warehouse):
    outcomes_df = curated_warehouse_load(
        spark,
        write_staged_offers(tmp_path, [case[0] for case in CASES]),
        warehouse.root,
    )
    assert sorted(outcomes_df.collect()) == [
        (row_id, *case[1:]) for row_id, case in enumerate(CASES, 1)
    ]
    assert warehouse.read(FACT).count() == 3
    towns_df = warehouse.read(DIM_LOCATION).select(
        "location_key", "city", "status_code"
    )
    assert sorted(towns_df.collect()) == [(7, "Gdynia", 3), (8, "Ełk", 2)]
    quarantined_df = warehouse.read(curated.QUARANTINE).select("month", "outcome")
    assert sorted(quarantined_df.collect()) == [
        ("13", "bad_month"),
        ("m" * 17, "too_wide"),
    ]
    assert warehouse.read(curated.HELD_OFFERS).select("row_id", "area").collect() == [
        (7, 1500.5)
    ]
    validation_df = spark.read.parquet(f"{warehouse.root}/validation_summary.parquet")
    totals_df = spark.read.parquet(f"{warehouse.root}/load_totals.parquet")
    assert validation_df.where("rule = 'fact_keys'").collect() == [
        ("fact_keys", 3, 0, True)
    ]
    assert totals_df.where("table_name = 'dim_location'").first().row_count == 2


def test_dimensions_and_side_outputs_avoid_redundant_offer_scans(
    spark, tmp_path, warehouse, written_plans
):
    curated_warehouse_load(
        spark,
        write_staged_offers(tmp_path, [case[0] for case in CASES]),
        warehouse.root,
    )
    screened_path, _ = written_plans[0]
    downstream_paths = [
        path for path, plan in written_plans for _ in range(plan.count(screened_path))
    ]
    # Expect one scan each for excluded offers, towns, dimension members and keys.
    assert len(downstream_paths) == 4 and not any(
        path.startswith(warehouse.root) for path in downstream_paths
    )


def test_null_labels_become_dimension_members_and_duplicate_ids_share_outcome(
    spark, tmp_path, warehouse
):
    null_labels = dict(
        offer_type=None,
        market=None,
        offer_type_of_building=None,
        floor=None,
        area=None,
        rooms=None,
    )
    overrides = [dict(row_id=row_id, **null_labels) for row_id in (11, 11, 12)]
    overrides += [
        dict(row_id=None, month="JAN"),
        dict(row_id=13, city_name=None, offer_type="agency"),
    ]
    overrides += [
        dict(row_id=14, city_name="Ełk", longitude=22.0, population=population)
        for population in (5, 5, 9)
    ]
    outcomes_df = curated_warehouse_load(
        spark, write_staged_offers(tmp_path, overrides), warehouse.root
    ).select("row_id", "outcome")
    expected = [
        *[(11, "loaded")] * 2,
        (12, "repeat"),
        (None, "repeat"),
        *[(14, "loaded")] * 3,
    ]
    assert_same_rows(outcomes_df.collect(), expected)
    assert [warehouse.read(table).count() for table in (*DIMENSIONS, FACT)] == [
        2,
        2,
        1,
        2,
        2,
        3,
    ]
    assert warehouse.read(DIM_LOCATION).where("city = 'Ełk'").first().population == 5


def test_strict_load_writes_no_star_tables_when_label_is_too_long(
    spark, tmp_path, warehouse
):
    with pytest.raises(DataQualityError, match="1 offers have an overlong label"):
        curated_warehouse_load(
            spark,
            write_staged_offers(tmp_path, [{}, dict(market="m" * 17)]),
            warehouse.root,
            strict=True,
        )
    assert not any(map(warehouse.exists, STAR_TABLES))


def test_load_raises_when_fact_table_is_empty(spark, tmp_path):
    with pytest.raises(DataQualityError, match="the fact is empty"):
        curated_warehouse_load(spark, write_staged_offers(tmp_path, [dict(month="13")]))
