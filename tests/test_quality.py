"""Test the data quality audits on a star schema seeded with invalid data."""

import pytest

from flatstar.quality import queries, sql
from flatstar.schemas import AREA_REVIEWS, STAGED_OFFERS
from tests.builders import NOON, add_parquet_file, fact, location, offers, write_star
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def broken(tmp_path_factory):
    """Write a star with null and duplicate keys, duplicate rows, orphan facts, an empty dimension and empty staging."""
    data_dir = write_star(
        tmp_path_factory.mktemp("broken"),
        [
            fact(),
            fact(),
            fact(market_key=3, price=None, area=None),
            fact(location_key=99, market_key=2),
        ],
        dim_market=[
            (1, "primary"),
            (2, "x" * 17),
            (3, "primary"),
            (3, "auction"),
            (None, "other"),
        ],
        dim_location=[location(1), location(2, city="Town 1", country=None)],
        dim_offer=[],
    )
    add_parquet_file(data_dir, STAGED_OFFERS, [])
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "audit_foreign_keys",
        "audit_dimension_keys",
        "audit_hierarchies",
        "audit_column_widths",
        "validation_suite",
    ],
)
def test_audits_match_reference_sql_on_invalid_data(spark, broken, name):
    assert_matches_sql(
        getattr(queries, name)(spark, broken), broken, getattr(sql, name.upper())
    )


def test_only_disallowed_nulls_and_overlong_strings_violate_constraints(spark, broken):
    findings = queries.audit_star_constraints(spark, broken).collect()
    assert sorted(row[:-1] for row in findings if not row.passed) == [
        ("dim_market", "market_key", True, 1, None, 0),
        ("dim_market", "market_label", True, 0, 16, 1),
        ("fact_offer_snapshot", "price", True, 1, None, 0),
    ]
    nullable_columns = {
        "country",
        "property_type",
        "floor",
        "area_category",
        "area_code",
        "area",
    }
    assert {
        row.column_name for row in findings if row.passed and row.nulls
    } == nullable_columns


def test_inferred_areas_are_flagged_for_review_and_scored_against_reviews(
    spark, tmp_path, warehouse
):
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(*(dict(area=area) for area in (1500.0, 4223.0, 4500.0, 2000.0, 9000.0))),
    )
    queries.audit_area_outliers(spark, tmp_path, warehouse.root)
    flagged_df = spark.read.parquet(f"{warehouse.root}/areas_to_review.parquet").select(
        "row_id", "band", "guessed_area"
    )
    expected = [
        (2, "ambiguous", 42.23),
        (3, "ambiguous", 45),
        (4, "ambiguous", 20),
        (5, "outlier", 90),
    ]
    assert sorted(flagged_df.collect()) == expected

    reviews = [
        (1, 2, NOON, "correct", 42.0),
        (2, 3, NOON, "keep", None),
        (3, 4, NOON, "unsure", None),
    ]
    add_parquet_file(tmp_path, AREA_REVIEWS, reviews)
    hit_rates = queries.audit_repair_hit_rate(spark, tmp_path).collect()
    assert sorted(hit_rates) == [
        ("ambiguous", 3, 2, 1, 0.5),
        ("ok", 1, 0, 0, None),
        ("outlier", 1, 0, 0, None),
    ]
