"""Tests for market analyses on skewed groups and edge cases, and for approximate versus exact results."""

import math
import random

import pytest

from flatstar.market import queries, sql
from flatstar.market.valuation import estimate_valuations
from flatstar.schemas import STAGED_OFFERS
from flatstar.sources.warehouse import read_staged
from tests.builders import add_parquet_file, fact, offers, write_star
from tests.compare import assert_matches_sql, assert_same_rows, run_sql, to_tuples


def test_range_partitioned_valuations_match_all_pairs_reference(spark, tmp_path):
    rng = random.Random(7)
    areas = [*(float(area) for area in range(30, 70, 2)), 4100.0, 0.0, None]
    rows = [
        dict(
            area=rng.choice([50.0, rng.choice(areas)]),
            price=rng.choice([0.0, 1e5 + index, 3e5]),
            **period,
        )
        for period in (
            dict(month="dec", year=2021),
            dict(month="January"),
            dict(month="March"),
            dict(month="?"),
        )
        for index in range(120)
    ]
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(*rows, dict(rooms=1), dict(rooms=1, month="Feb"), first_id=-60),
    )
    result_df = estimate_valuations(read_staged(spark, tmp_path), 5, task_rows=10)
    assert_matches_sql(result_df, tmp_path, sql.COMPARABLE_OFFER_VALUATION)


def test_area_difference_ties_are_broken_by_highest_row_id(spark, tmp_path):
    candidates = [
        dict(area=float(area), price=1000.0 * area * area) for area in range(50, 30, -1)
    ]
    targets = [dict(area=area, month="February") for area in (1e21, 1e19, 40.5)]
    add_parquet_file(tmp_path, STAGED_OFFERS, offers(*candidates, *targets))
    result_df = queries.comparable_offer_valuation(spark, tmp_path)
    assert result_df.where("row_id = 21").collect() == [(21, 5, 20, 1e19 * 33000)]
    assert_matches_sql(result_df, tmp_path, sql.COMPARABLE_OFFER_VALUATION)


def make_filler_offers(count):
    """Build offers in distinct towns so that the segments under test are small relative to the dataset."""
    return offers(
        *(dict(city_name=f"Town {index}") for index in range(count)), first_id=10_000
    )


def test_small_segments_are_shuffled_once_and_sorted_twice(
    spark, tmp_path, written_plans
):
    rng = random.Random(3)
    rows = [
        dict(
            area=rng.choice([40.0, 42.0, 44.0, rng.uniform(30, 60)]),
            price=rng.choice([0.0, 1e5 + index]),
            **period,
        )
        for period in (
            dict(month="dec", year=2021),
            dict(month="January"),
            dict(month="Feb"),
        )
        for index in range(80)
    ]
    add_parquet_file(tmp_path, STAGED_OFFERS, offers(*rows) + make_filler_offers(3000))
    assert_matches_sql(
        queries.comparable_offer_valuation(spark, tmp_path),
        tmp_path,
        sql.COMPARABLE_OFFER_VALUATION,
    )
    path, plan = next(
        (path, plan) for path, plan in written_plans if "nearest_row_id" in plan
    )
    assert STAGED_OFFERS.name in plan and spark.read.parquet(path).count() == 3240
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 2


@pytest.mark.parametrize("towns", [0, 1000], ids=["large segments", "small segments"])
def test_valuations_handle_null_keys_duplicate_ids_and_many_ties(
    spark, tmp_path, towns
):
    null_keys = dict(city_name=None, market=None, rooms=None)
    rows = offers(
        *(
            dict(area=float(area), price=1000.0 * area * area)
            for area in range(50, 30, -1)
        )
    )
    rows += offers(dict(area=1e21, month="February"), first_id=21) * 2
    rows += (
        offers(
            null_keys,
            null_keys | dict(price=None),
            null_keys | dict(month="February"),
            first_id=31,
        )
        * 2
    )
    rows += offers(dict(row_id=None, month="May"), dict(area=None), dict(month=None))
    add_parquet_file(tmp_path, STAGED_OFFERS, rows + make_filler_offers(towns))
    result_df = queries.comparable_offer_valuation(spark, tmp_path).where(
        "row_id IS NULL OR row_id < 10000"
    )
    unmatched_rows = [
        (row_id, 0, None, None) for row_id in (*range(1, 21), 31, 31, 32, 32, None)
    ]
    assert_same_rows(
        result_df.collect(),
        unmatched_rows + [(21, 5, 20, 1e19 * 33000), (33, 2, 31, 300000.0)] * 2,
    )


def test_empty_input_returns_no_valuations(spark, tmp_path):
    add_parquet_file(tmp_path, STAGED_OFFERS, [])
    assert queries.comparable_offer_valuation(spark, tmp_path).isEmpty()


def test_premiums_compare_medians_only_in_cells_with_both_groups(spark, tmp_path):
    first_town = [fact(price=price) for price in (100.0, 400.0, 9000.0)]
    first_town += [fact(price=price, market_key=2) for price in (50.0, 150.0)]
    second_town = [
        fact(location_key=2, property_key=2, market_key=key, price=100.0 * key)
        for key in (1, 2)
    ]
    unmatched_facts = [
        fact(location_key=3),
        fact(market_key=2, location_key=3, price=0.0),
    ]
    premiums_df = queries.like_for_like_premiums(
        spark, write_star(tmp_path, first_town + second_town + unmatched_facts)
    )
    assert_same_rows(
        premiums_df.collect(),
        [("market", "North", 2020, 2, 3, (4 * 4 * 0.5) ** (1 / 3))],
    )


def test_trend_windows_use_calendar_months_not_row_offsets(spark, tmp_path):
    rates = [(1, 100), (1, 300), (2, 400), (4, 100), (13, 500)]
    source_dir = write_star(
        tmp_path, [fact(date_key=key, price=50.0 * rate) for key, rate in rates]
    )
    assert sorted(
        row[1:] for row in queries.price_trend_by_region(spark, source_dir).collect()
    ) == [
        (2020, 1, 2, 200.0, None, None, 200.0, 2),
        (2020, 2, 1, 400.0, 2.0, None, 300.0, 3),
        (2020, 4, 1, 100.0, None, None, 250.0, 4),
        (2021, 1, 1, 500.0, None, 2.5, 500.0, 1),
    ]


def test_near_duplicates_match_transitively_within_three_percent_inclusive(
    spark, tmp_path
):
    price_chain = [
        dict(price=price, floor=None)
        for price in (106090.0, 100000.0, 103000.0, 109273.0)
    ]
    duplicate_candidates = [
        dict(area=4000.0, offer_type="agency"),
        {},
        dict(month="JANUARY"),
        dict(price=0.0),
        dict(price=0.0),
    ]
    add_parquet_file(
        tmp_path, STAGED_OFFERS, offers(*price_chain, *duplicate_candidates)
    )
    assert sorted(queries.near_duplicate_offers(spark, tmp_path).collect()) == [
        *((row_id, 1, 3, 100000.0) for row_id in (1, 2, 3)),
        *((row_id, 5, 2, 300000.0) for row_id in (5, 6)),
    ]


def test_listing_spell_spans_year_boundary_and_ends_at_gap(spark, tmp_path):
    observations = [
        ("Jan", 2022, 9.0),
        ("January", 2022, 8.0),
        ("December", 2021, 9.0),
        ("March", 2022, 7.0),
        ("2", 2022, 1.0),
    ]
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(
            *(dict(month=m, year=y, price=p, area=None) for m, y, p in observations)
        ),
    )
    spells = sorted(queries.listing_spells(spark, tmp_path).collect())
    assert spells == [(1, 202112, 2, 9.0, 8.0, 1), (4, 202203, 1, 7.0, 7.0, 0)]


def test_market_with_zero_dispersion_has_no_outliers(spark, tmp_path):
    add_parquet_file(tmp_path, STAGED_OFFERS, offers(*[{}] * 20, dict(price=1e9)))
    assert queries.price_outliers(spark, tmp_path).isEmpty()


def test_queries_handle_missing_capitals_and_base_year(spark, tmp_path):
    source_dir = write_star(tmp_path, [fact(date_key=13)])
    assert queries.price_by_distance_to_capital(spark, source_dir).isEmpty()
    assert queries.mix_adjusted_price_index(spark, source_dir).collect() == [
        (2021, 1, 0, None, 0.0)
    ]


def test_approx_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    exact_sql = f"WITH {sql.rated('location', 'date')} SELECT region, year, list(rate ORDER BY rate) FROM rated"
    rates = {
        row[:2]: row[2]
        for row in to_tuples(
            run_sql(data_dir, f"{exact_sql} GROUP BY ROLLUP (region, year)")
        )
    }
    estimates = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(rates)
    for row in estimates:
        sorted_rates = rates[row.region, row.year]
        assert row.offers == len(sorted_rates) and row.level == 2 - [
            row.region,
            row.year,
        ].count(None)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = max(math.floor((quantile - 0.01) * row.offers), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.offers) + 1, row.offers)
            assert sorted_rates[min_rank - 1] <= estimate <= sorted_rates[max_rank - 1]


def test_approx_distinct_listings_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {sql.LISTING_OBSERVATIONS} SELECT voivodeship, year, month_no, count(*), count(DISTINCT listing)
        FROM sightings GROUP BY ROLLUP (voivodeship, year, month_no)"""
    exact_counts = {row[:3]: row[3:] for row in to_tuples(run_sql(data_dir, exact_sql))}
    estimates = queries.approx_distinct_listings(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        offer_count, listing_count = exact_counts[row.voivodeship, row.year, row.month]
        assert row.offers == offer_count and row.listings == pytest.approx(
            listing_count, rel=0.05, abs=2
        )


def test_listings_with_nulls_in_different_columns_are_distinct(spark, tmp_path):
    rows = [
        dict(floor=None),
        dict(area=None),
        dict(offer_type_of_building=None),
        dict(floor=None, month="Feb"),
    ]
    add_parquet_file(tmp_path, STAGED_OFFERS, offers(*rows, *rows))
    assert queries.approx_distinct_listings(spark, tmp_path).where("level = 0").first()[
        -2:
    ] == (8, 3)
