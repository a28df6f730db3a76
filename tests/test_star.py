"""Test dimension lookups, failure recovery and incremental loads of the star schema."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError, FlatstarError, IncompleteTableError
from flatstar.quality.keys import check_foreign_keys
from flatstar.quality.loads import reconcile_load
from flatstar.schemas import (
    CITY_STATUSES,
    DIM_DATE,
    DIM_LOCATION,
    DIM_MARKET,
    DIMENSIONS,
    MONTHLY_FACT,
    STAGED_OFFERS,
    STAR_TABLES,
)
from flatstar.sources.warehouse import Warehouse
from flatstar.star import queries, repair
from flatstar.star.facts import EXACT_RULES
from flatstar.star.load import OVERLONG_LABELS, LoadOptions, copy_star, load_star
from flatstar.star.merge import merge_new_offers, replace_months
from flatstar.star.model import Star
from flatstar.star.statuses import with_status
from tests.builders import (
    add_parquet_file,
    list_data_files,
    fact,
    frame,
    location,
    month,
    offers,
    staged,
    write_star,
)
from tests.compare import assert_same_rows

# Price identifies each case: same-named cities, a null floor and its sentinel value, a large flat, an invalid month.
EDGE_CASE_OFFERS = [
    dict(price=1.0, city_name="Brzeg", voivodeship="North"),
    dict(price=2.0, city_name="Brzeg", voivodeship="South"),
    dict(price=3.0, floor=None),
    dict(price=3.0, floor=None),
    dict(price=4.0, floor=100),
    dict(price=5.0, rooms=6),
    dict(price=6.0, month="13"),
]
# The staged offer that corresponds to the default fact row.
EXISTING_OFFER = dict(
    city_name="Town 1", voivodeship="North", year=2020, area=50.0, price=500000.0
)


def count_facts_by_price(star):
    return dict(star.fact.groupBy("price").count().collect())


def test_loose_lookups_drop_and_duplicate_offers_until_overwritten_by_exact_load(
    spark, warehouse
):
    staged_df = staged(spark, *EDGE_CASE_OFFERS)
    loose_counts = {1.0: 2, 2.0: 2, 3.0: 2, 4.0: 2}
    assert count_facts_by_price(load_star(warehouse, staged_df)) == loose_counts
    assert [
        row.month
        for row in spark.read.parquet(
            f"{warehouse.root}/undated_offers.parquet"
        ).collect()
    ] == ["13"]
    assert (
        count_facts_by_price(
            load_star(warehouse, staged_df, LoadOptions(rules=EXACT_RULES))
        )
        == loose_counts
    )
    exact_star = load_star(
        warehouse, staged_df, LoadOptions(rules=EXACT_RULES, overwrite=True)
    )
    assert count_facts_by_price(exact_star) == dict.fromkeys(
        [1.0, 2.0, 3.0, 4.0, 5.0], 1
    )


def test_reconciliation_accounts_for_all_row_count_differences(spark):
    assert sorted(reconcile_load(staged(spark, *EDGE_CASE_OFFERS)).collect()) == [
        (2022, "13", 1, 1, 0, 0, 0, 0),
        (2022, "January", 6, 0, 1, 1, 4, 8),
    ]


def test_load_resumes_after_interrupted_fact_write(spark, warehouse, monkeypatch):
    original_write = warehouse._write

    def interrupt_fact_write(table, df, *args, **kwargs):
        if table is not MONTHLY_FACT:
            return original_write(table, df, *args, **kwargs)
        original_write(table, df.limit(1), *args, **kwargs)
        raise InterruptedError

    staged_df = staged(spark, dict(price=1.0), dict(price=2.0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_write", interrupt_fact_write)
        load_star(warehouse, staged_df)
    dimension_files = list_data_files(warehouse.path(DIM_LOCATION))
    assert count_facts_by_price(load_star(warehouse, staged_df)) == {1.0: 1, 2.0: 1}
    assert list_data_files(warehouse.path(DIM_LOCATION)) == dimension_files


def test_strict_months_fails_load_before_writing_star(spark, warehouse):
    with pytest.raises(DataQualityError, match="1 offers have an unreadable month"):
        load_star(
            warehouse, staged(spark, *EDGE_CASE_OFFERS), LoadOptions(strict_months=True)
        )
    assert not any(map(warehouse.exists, DIMENSIONS))


def test_ignore_case_keeps_most_frequent_spelling(spark, warehouse):
    staged_df = staged(
        spark, dict(market="PRIMARY"), dict(), dict(offer_type_of_building=None)
    )
    star = load_star(warehouse, staged_df, LoadOptions(ignore_case=True))
    assert (
        star.table(DIM_MARKET).collect() == [(1, "primary")] and star.fact.count() == 2
    )


def test_capital_lookup_ignores_case_and_foreign_accents_but_not_polish_diacritics(
    spark,
):
    statuses = [
        ("Brzélmin", 1, "National"),
        *((city, 2, "Regional") for city in ("Łurzów", "Brzelmin", "A B")),
    ]
    expected = {
        "ŁURZÓW": 2,
        "Łurzo\u0301w": 2,
        "Lurzow": 3,
        "Łurzów ": 3,
        "brzèlmin": 1,
        "A\xa0B": 3,
    }
    cities_df = spark.createDataFrame([(city,) for city in expected], "city string")
    result = with_status(cities_df, frame(spark, CITY_STATUSES, statuses))
    assert_same_rows(result.select("city", "status_code").collect(), expected.items())


def test_merge_inserts_new_offers_once_without_reusing_orphan_keys(
    spark, warehouse, tmp_path
):
    copy_star(
        Star.open(spark, write_star(tmp_path, [fact(), fact(), fact(location_key=7)])),
        warehouse,
    )
    new_offer = EXISTING_OFFER | dict(city_name="Newtown", floor=None, price=9.0)
    staged_df = staged(
        spark,
        EXISTING_OFFER | dict(month="JAN", area=5000.0),
        new_offer,
        new_offer,
        dict(month="n/a"),
    )
    assert merge_new_offers(warehouse, staged_df).collect() == [(2020, 1, 2, 1, 1, 9.0)]
    assert merge_new_offers(warehouse, staged_df).collect() == [
        (2020, 1, 2, 2, 0, None)
    ]
    star = Star(warehouse.read)
    assert count_facts_by_price(star) == {500000.0: 3, 9.0: 1}
    assert sum(row.orphan_facts for row in check_foreign_keys(star).collect()) == 1


def test_replace_months_leaves_other_partitions_untouched(spark, warehouse, tmp_path):
    copy_star(
        Star.open(
            spark,
            write_star(tmp_path, [fact(), fact(), fact(date_key=2), fact(date_key=99)]),
        ),
        warehouse,
    )
    february_files = list_data_files(
        f"{warehouse.path(MONTHLY_FACT)}/year_month=202002"
    )
    staged_df = staged(
        spark,
        EXISTING_OFFER | dict(price=1.0),
        EXISTING_OFFER | dict(price=1.0, month="jan"),
        dict(year=2031, price=2.0),
    )
    assert_same_rows(
        replace_months(warehouse, staged_df).collect(),
        [
            (None, None, "kept", 1, 500000.0, 0),
            (2020, 1, "replaced", 1, 1.0, 2),
            (2020, 2, "kept", 1, 500000.0, 0),
            (2031, 1, "added", 1, 2.0, 0),
        ],
    )
    first_run_rows = warehouse.read(MONTHLY_FACT).collect()
    replace_months(warehouse, staged_df)
    assert_same_rows(warehouse.read(MONTHLY_FACT).collect(), first_run_rows)
    assert february_files and february_files <= list_data_files(
        warehouse.path(MONTHLY_FACT)
    )


def test_quarter_scan_uses_partition_pruning(spark, tmp_path, capsys):
    data_dir = write_star(
        tmp_path, [fact(date_key=key) for key in (24, 25, 25, 28, 99)]
    )
    quarter_df = queries.fact_quarter_scan(spark, data_dir)
    assert [row.year_month for row in quarter_df.collect()] == [202201, 202201]
    quarter_df.explain("formatted")
    assert "PartitionFilters: [date_key" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("most_keys", "step"), [(3, "In(location_key, [4,5,6])"), (2, "LeftSemi")]
)
def test_dimension_filter_uses_pushdown_or_semi_join(
    spark, tmp_path, monkeypatch, capsys, most_keys, step
):
    monkeypatch.setattr("flatstar.star.model.MOST_LISTED_KEYS", most_keys)
    star = Star.open(
        spark,
        write_star(tmp_path, [fact(location_key=key) for key in (1, 4, 6, 6, 99)]),
    )
    filtered_df = star.restricted(DIM_LOCATION, F.col("region") == "South").fact
    assert sorted(row.location_key for row in filtered_df.collect()) == [4, 6, 6]
    filtered_df.explain("formatted")
    assert step in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [queries.fact_merge_new_offers, queries.fact_replace_months]
)
def test_fact_table_not_partitioned_by_month_is_rejected_before_any_write(
    spark, tmp_path, job
):
    add_parquet_file(
        write_star(tmp_path, [fact(), fact(date_key=2)]), STAGED_OFFERS, offers({})
    )
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(FlatstarError, match="not a folder divided by year_month"):
        job(spark, tmp_path, tmp_path)
    assert set(tmp_path.rglob("*")) == original_files


def test_replace_months_recovers_from_interrupted_partition_swap(
    spark, warehouse, tmp_path, monkeypatch
):
    copy_star(
        Star.open(spark, write_star(tmp_path, [fact(), fact(date_key=2)])), warehouse
    )
    staged_df = staged(spark, EXISTING_OFFER | dict(price=1.0))
    original_write = warehouse._write

    def interrupt_partition_swap(table, *args, **kwargs):
        if table is not MONTHLY_FACT:
            return original_write(table, *args, **kwargs)
        shutil.rmtree(Path(warehouse.path(table), "year_month=202001"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_write", interrupt_partition_swap)
        replace_months(warehouse, staged_df)
    with pytest.raises(IncompleteTableError):
        warehouse.read(MONTHLY_FACT)
    replace_months(warehouse, staged_df)
    assert count_facts_by_price(Star(warehouse.read)) == {1.0: 1, 500000.0: 1}


def test_merge_reads_only_partitions_for_incoming_months(spark, warehouse, tmp_path):
    copy_star(
        Star.open(
            spark, write_star(tmp_path, [fact(), fact(date_key=2, location_key=7)])
        ),
        warehouse,
    )
    for file in list_data_files(f"{warehouse.path(MONTHLY_FACT)}/year_month=202002"):
        file.write_text("corrupted for this test, so that any read of it fails")
    staged_df = staged(
        spark, EXISTING_OFFER, EXISTING_OFFER | dict(city_name="Newtown", price=9.0)
    )
    assert merge_new_offers(warehouse, staged_df).collect() == [(2020, 1, 2, 1, 1, 9.0)]
    assert (
        warehouse.read(DIM_LOCATION).where("city = 'Newtown'").first().location_key == 8
    )


def test_overlong_labels_are_reported_and_fail_strict_load(spark, warehouse):
    staged_df = staged(spark, dict(market="m" * 16), dict(market="m" * 17))
    with pytest.raises(DataQualityError, match="1 labels are too long"):
        load_star(warehouse, staged_df, LoadOptions(strict_widths=True))
    assert not any(map(warehouse.exists, DIMENSIONS))
    assert load_star(warehouse, staged_df).fact.count() == 2
    assert warehouse.read(OVERLONG_LABELS).collect() == [
        ("dim_market", "market_label", 16, "m" * 17)
    ]


def test_invalid_months_are_reported_and_fail_strict_date_dimension_build(
    spark, warehouse, tmp_path
):
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers({}, dict(month="13"), dict(month="13"), dict(month="n/a")),
    )
    with pytest.raises(DataQualityError, match="2 month texts"):
        queries.build_dim_date(spark, tmp_path, warehouse.root, strict=True)
    assert not warehouse.exists(DIM_DATE)
    assert [
        row.label
        for row in queries.build_dim_date(spark, tmp_path, warehouse.root).collect()
    ] == ["January 2022"]
    invalid_months_df = spark.read.parquet(
        f"{warehouse.root}/unreadable_months.parquet"
    )
    assert sorted(invalid_months_df.collect()) == [("13", 2), ("n/a", 1)]


def test_location_history_adds_version_only_when_most_frequent_population_changes(
    spark, tmp_path
):
    populations = [
        ("Jan", 10),
        ("January", 10),
        ("Jan", 99),
        ("March", 10),
        ("April", 10),
        ("April", 20),
        ("May", 10),
    ]
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(*(dict(month=m, population=p) for m, p in [*populations, ("13", 5)])),
    )
    assert sorted(
        row[2:] for row in queries.location_history(spark, tmp_path).collect()
    ) == [
        (1, 10, 202201, 202204, 4),
        (2, 20, 202204, 202205, 2),
        (3, 10, 202205, None, 1),
    ]


def test_repair_merges_duplicates_quarantines_orphans_and_is_idempotent(
    spark, warehouse, tmp_path
):
    dates = [month(1), month(1) | dict(date_key=5)]
    locations = [location(1), location(2, city="Town 1")]
    facts = [
        fact(),
        fact(),
        fact(date_key=5, location_key=2),
        *[fact(area=None)] * 2,
        fact(market_key=9),
    ]
    data_dir = write_star(
        tmp_path / "source", facts, dim_date=dates, dim_location=locations
    )
    with pytest.raises(
        DataQualityError, match="1 facts have unknown keys and 2 members"
    ):
        repair.validate_star_integrity(Star.open(spark, data_dir))
    with pytest.raises(ValueError, match="another folder"):
        queries.star_repair(spark, data_dir, data_dir)

    lineage = queries.star_repair(spark, data_dir, warehouse.root).collect()
    assert_same_rows(
        lineage,
        [(1, 1, 1, 1, 1, 50.0, 500000.0, 3, 1), (1, 1, 1, 1, 1, None, 500000.0, 2, 0)],
    )
    assert sorted(warehouse.read(repair.MERGED_KEYS).collect()) == [
        ("dim_date", 5, 1),
        ("dim_location", 2, 1),
    ]
    assert [
        row.unknown_keys for row in warehouse.read(repair.ORPHAN_FACTS).collect()
    ] == ["market_key"]
    rerun_warehouse = Warehouse(spark)
    repair.repair_star(Star(warehouse.read), rerun_warehouse)
    for table in STAR_TABLES:
        assert_same_rows(
            rerun_warehouse.read(table).collect(), warehouse.read(table).collect()
        )
