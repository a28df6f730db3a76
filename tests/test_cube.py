"""Tests for cube processing, refreshes and queries."""

import re

import pytest

from flatstar.cube import queries, store
from flatstar.cube.requests import CubeRequest, execute_request
from flatstar.errors import DataQualityError
from flatstar.schemas import STAGED_OFFERS
from flatstar.sources.warehouse import Warehouse
from flatstar.star.model import Star
from flatstar.star.queries import fact_merge_new_offers
from tests.builders import (
    add_parquet_file,
    list_data_files,
    fact,
    location,
    month,
    offers,
    write_star,
)
from tests.compare import assert_same_rows, get_physical_plan

FACTS = [
    fact(price=100.0, area=10.0),
    fact(price=100.0, area=10.0),
    fact(price=400.0, area=10.0, date_key=4, market_key=2),
    fact(price=200.0, area=None, date_key=13, location_key=4, property_key=2),
    fact(price=999.0, offer_key=9, date_key=99),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    star = Star.open(spark, write_star(tmp_path_factory.mktemp("star"), FACTS))
    cells_df = store.process_cube(star, Warehouse(spark))
    return lambda **request: execute_request(
        CubeRequest(**request), cells_df, star
    ).collect()


def test_empty_request_returns_grand_totals(ask):
    assert ask() == [(4, 800.0, 30.0)]


def test_drill_down_orders_totals_before_children(ask):
    assert ask(
        drill={"time": "quarter"}, measures=["offers", "avg_price", "avg_price_m2"]
    ) == [
        (0, None, None, None, 4, 200.0, 20.0),
        (1, 2020, None, None, 3, 200.0, 20.0),
        (2, 2020, 1, "Q1 2020", 2, 100.0, 10.0),
        (2, 2020, 2, "Q2 2020", 1, 400.0, 40.0),
        (1, 2021, None, None, 1, 200.0, None),
        (2, 2021, 1, "Q1 2021", 1, 200.0, None),
    ]


def test_month_is_qualified_by_year_and_labelled_by_name(ask):
    january_rows = [(2020, 1, "January", 2), (2021, 1, "January", 1)]
    assert ask(by=["month"], where={"month": [1]}, measures=["offers"]) == january_rows
    assert (
        ask(by=["year", "month"], where={"quarter": ["2021-1"]}, measures=["offers"])
        == january_rows[1:]
    )


def test_filters_select_members_and_omit_empty_cells(ask):
    assert ask(by=["region"], where={"floor": [None]}, measures=["offers"]) == [
        ("South", 1)
    ]
    assert ask(where={"region": ["South"], "year": [2020, 2022]}) == []


@pytest.mark.parametrize(
    "mistake",
    [
        dict(by=["colour"]),
        dict(drill={"time": "week"}),
        dict(measures=["median"]),
        dict(by=["year"], drill={"time": "year"}),
        dict(where={"region": ["Atlantis"]}),
        dict(where={"month": ["2020-13"]}),
    ],
)
def test_invalid_request_raises(ask, mistake):
    with pytest.raises(ValueError):
        ask(**mistake)


def test_strict_processing_reports_key_errors_and_fails(spark, warehouse, tmp_path):
    towns = [location(1, city="Brzeg"), location(4, city="Brzeg", region="South")]
    markets = [
        (1, "primary"),
        (2, "aftermarket"),
        (3, "auction"),
        (3, "exchange"),
        (None, "other"),
    ]
    star = Star.open(
        spark, write_star(tmp_path, FACTS, dim_location=towns, dim_market=markets)
    )
    with pytest.raises(DataQualityError, match="key errors"):
        store.process_cube(star, warehouse, strict=True)
    assert not warehouse.exists(store.CUBE_CELLS)
    assert warehouse.read(store.KEY_ERRORS).select(
        "price", "unknown_keys"
    ).collect() == [(999.0, "offer_key,date_key")]
    assert_same_rows(
        warehouse.read(store.DIMENSION_FAULTS).collect(),
        [
            ("dim_location", "several_parents", "Brzeg", "city_region"),
            ("dim_market", "null_key", None, None),
            ("dim_market", "repeated_key", "3", None),
        ],
    )


def test_refresh_overwrites_only_delivered_month_partitions(spark, warehouse, tmp_path):
    initial_dir = write_star(
        tmp_path / "before", [fact(date_key=23), fact(date_key=24, location_key=4)]
    )
    refresh_dir = write_star(
        tmp_path / "after", [fact(date_key=24), fact(date_key=25), fact(date_key=25)]
    )
    store.build_monthly_cube(Star.open(spark, initial_dir), warehouse)
    november_files = list_data_files(
        f"{warehouse.path(store.MONTHLY_CUBE)}/year_month=202111"
    )
    cells_df = queries.cube_refresh(spark, refresh_dir, warehouse.root).select(
        "year_month", "region", "offers"
    )
    assert sorted(cells_df.collect()) == [
        (202111, "North", 1),
        (202112, "North", 1),
        (202201, "North", 2),
    ]
    assert november_files and november_files <= list_data_files(warehouse.root)


def test_request_prunes_partitions_and_aggregates_before_rollup(spark, tmp_path):
    request = CubeRequest(
        drill={"time": "month"}, where={"quarter": ["2020-2"], "region": ["North"]}
    )
    plan = get_physical_plan(
        queries.cube_adhoc_query(spark, write_star(tmp_path, FACTS), request=request)
    )
    (scan,) = (line for line in plan.splitlines() if "cube_cells" in line)
    assert re.search(
        r"PartitionFilters: \[year_month#\d+ IN \((20200[456],?){3}\)", scan
    )
    assert "EqualTo(region,North)" in scan
    assert "HashAggregate" in plan[plan.index("Expand") : plan.index(scan)]


def test_market_filter_is_pushed_down_to_fact_scan(spark, tmp_path):
    sliced_df = queries.cube_time_by_geography(spark, write_star(tmp_path, FACTS))
    assert "EqualTo(market_key,2)" in get_physical_plan(sliced_df)
    assert [row.price_sum for row in sliced_df.collect()] == [400.0] * 9


def test_cube_is_reused_until_merge_changes_star_tables(spark, tmp_path, warehouse):
    def count_offers():
        return (
            queries.cube_adhoc_query(
                spark, warehouse.root, tmp_path / "cube", CubeRequest()
            )
            .first()
            .offers
        )

    source_dir = write_star(tmp_path / "source", FACTS)
    add_parquet_file(source_dir, STAGED_OFFERS, [])
    fact_merge_new_offers(spark, source_dir, warehouse.root)
    assert count_offers() == 4
    cube_files = list_data_files(tmp_path / "cube")
    assert count_offers() == 4 and list_data_files(tmp_path / "cube") == cube_files
    add_parquet_file(source_dir, STAGED_OFFERS, offers({}))
    fact_merge_new_offers(spark, source_dir, warehouse.root)
    assert count_offers() == 5


def test_time_rollup_orders_totals_before_children(spark, tmp_path):
    rows = queries.rollup_time(
        spark, write_star(tmp_path, [fact(date_key=key) for key in (13, 10, 2, 1)])
    ).collect()
    assert [row[1 : 1 + row.level] for row in rows] == [
        *[(), (2020,), (2020, 1), (2020, 1, 1), (2020, 1, 2), (2020, 4), (2020, 4, 10)],
        *[(2021,), (2021, 1), (2021, 1, 1)],
    ]


def test_drill_through_returns_facts_counted_in_cell(spark, tmp_path):
    filters = {"market_label": ["primary"], "month": ["2020-1", "2020-4"]}
    detail_df = queries.cube_drill_through(
        spark, write_star(tmp_path, [*FACTS, fact(offer_key=9)]), filters, ["label"]
    )
    assert detail_df.collect() == [("January 2020", 10.0, 100.0)] * 2


def test_members_with_conflicting_labels_multiple_parents_nulls_or_no_facts(
    spark, tmp_path
):
    dates = [month(2), month(10), month(10) | dict(date_key=11, month_label="Oct")]
    towns = [
        location(1, city="Brzeg"),
        location(2, city="Brzeg", region="South"),
        location(3, city="Ełk"),
    ]
    facts = [
        fact(date_key=10),
        fact(date_key=11, location_key=2, property_key=2),
        fact(date_key=2, offer_key=9),
    ]
    members_df = queries.cube_members(
        spark, write_star(tmp_path, facts, dim_date=dates, dim_location=towns)
    )
    assert_same_rows(
        members_df.where("attribute IN ('month', 'city', 'area_code')").collect(),
        [
            ("month", "2020-2", "2020-1", "February", 1, 0),
            ("month", "2020-10", "2020-4", "October", 2, 2),
            ("city", "Brzeg", "North", "Brzeg", 1, 1),
            ("city", "Brzeg", "South", "Brzeg", 1, 1),
            ("city", "Ełk", "North", "Ełk", 2, 0),
            ("area_code", None, None, None, 1, 1),
            ("area_code", "5", None, "50-59", 2, 1),
        ],
    )
