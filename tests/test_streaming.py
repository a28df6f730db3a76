"""Test that streaming jobs produce the same result regardless of input order, batching and restarts."""

import gzip
import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatstar.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIMENSIONS,
    EXPORT_FILES,
    FACT,
    RAW_OFFERS,
    STAGED_OFFERS,
)
from flatstar.sources.warehouse import read_staged
from flatstar.streaming import imports, prices, queries, sql, star
from flatstar.streaming.feeds import StreamOptions
from tests.builders import (
    NOON,
    add_parquet_file,
    make_csv_text,
    list_data_files,
    offers,
    record,
)
from tests.compare import assert_matches_sql, assert_same_rows

FEEDS = {
    "stream_import_files": EXPORT_FILES,
    "stream_reject_monitor": RAW_OFFERS,
    "stream_star_load": STAGED_OFFERS,
    "stream_cube_measures": FACT,
    "stream_price_alerts": STAGED_OFFERS,
    "stream_latest_prices": STAGED_OFFERS,
}


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash after the write and force a replay of that batch."""
    (commits_dir,) = Path(warehouse.root).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", FEEDS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, small_dir, tmp_path, warehouse, name
):
    job, feed = getattr(queries, name), FEEDS[name]
    data_dir = tmp_path / "feeds"
    rows = pq.read_table(Path(small_dir, f"{feed.name}.parquet")).to_pylist()
    random.Random(8).shuffle(rows)
    add_parquet_file(data_dir, feed, rows[0::3])
    add_parquet_file(data_dir, feed, rows[1::3])
    for table in {FACT, DIM_DATE, DIM_LOCATION} - {feed}:
        shutil.copy(Path(small_dir, f"{table.name}.parquet"), data_dir)

    job(spark, data_dir, warehouse.root, StreamOptions(files_per_batch=1))
    delete_last_commit(warehouse)
    add_parquet_file(data_dir, feed, rows[2::3])
    assert_matches_sql(
        job(spark, data_dir, warehouse.root), data_dir, getattr(sql, name.upper())
    )


def test_latest_file_version_replaces_earlier_versions_even_if_empty(
    spark, tmp_path, warehouse
):
    content = make_csv_text([record(), record(price="")])
    hour = timedelta(hours=1)
    batches = [
        [(1, "alone.csv", NOON, content)],
        [(2, "kept.csv", NOON, content), (3, "fixed.csv", NOON, content)],
        [
            (4, "alone.csv", NOON + hour, None),
            (5, "kept.csv", NOON - hour, content),
            (6, "fixed.csv", NOON, content),
        ],
    ]
    for files in batches:
        add_parquet_file(tmp_path, EXPORT_FILES, files)
        queries.stream_import_files(spark, tmp_path, warehouse.root)
    delete_last_commit(warehouse)
    assert sorted(
        queries.stream_import_files(spark, tmp_path, warehouse.root).collect()
    ) == [
        ("alone.csv", 4, 2, 0, 0, None),
        ("fixed.csv", 6, 2, 1, 1, 300000.0),
        ("kept.csv", 2, 2, 1, 1, 300000.0),
    ]
    for table in (imports.FILE_STAGING, imports.FILE_REJECTS):
        assert sorted(row.file_id for row in warehouse.read(table).collect()) == [2, 6]


def test_imports_csv_files_directly_from_inbox(spark, tmp_path, warehouse):
    for day, price in (("monday", "1"), ("tuesday", "2")):
        (tmp_path / "inbox" / day).mkdir(parents=True)
        (tmp_path / "inbox" / day / "offers.csv").write_text(
            make_csv_text([record(price=price)])
        )
        status_df = queries.stream_import_files(
            spark, tmp_path, warehouse.root, inbox=tmp_path / "inbox"
        )
    assert status_df.drop("file_id").collect() == [("offers.csv", 2, 1, 0, 2.0)]


def test_reject_monitor_counts_distinct_record_numbers_and_does_not_alert_at_20_percent(
    spark, tmp_path
):
    rows = [
        dict(batch_id=1, record_no=number, received_at=NOON, **record())
        for number in (-1, 0, 64, 2**40 + 63)
    ]
    rejected = rows[0] | dict(record_no=63, month=None)
    add_parquet_file(tmp_path, RAW_OFFERS, [*rows, rejected, rejected])
    assert queries.stream_reject_monitor(spark, tmp_path).collect() == [
        (NOON.date(), 5, 1, False)
    ]


def test_surrogate_keys_are_stable_across_batches_and_undated_offers_are_quarantined(
    spark, tmp_path, warehouse
):
    for row in offers(
        dict(city_name="Zabrze"), dict(month="13"), dict(city_name="Białystok")
    ):
        add_parquet_file(tmp_path, STAGED_OFFERS, [row])
        queries.stream_star_load(spark, tmp_path, warehouse.root)
    locations_df = warehouse.read(DIM_LOCATION).select(
        "location_key", "city", "status_code"
    )
    assert sorted(locations_df.collect()) == [(1, "Zabrze", 3), (2, "Białystok", 2)]
    assert [
        row.row_id for row in warehouse.read(star.UNDATED_STREAM_OFFERS).collect()
    ] == [2]


def test_batch_of_new_months_is_scanned_once_for_dimensions_and_once_for_facts(
    spark, tmp_path, warehouse, written_plans
):
    add_parquet_file(
        tmp_path, STAGED_OFFERS, offers({}, {}, dict(month="May"), dict(month="13"))
    )
    warehouse.create(*star.LOAD_TABLES)
    star.load_batch(warehouse, read_staged(spark, tmp_path), 0)
    output_paths = [
        path
        for path, plan in written_plans
        for _ in range(plan.count(f"{STAGED_OFFERS.name}.parquet"))
    ]
    assert output_paths[1:] == [
        f"{warehouse.path(star.UNDATED_STREAM_OFFERS)}/batch=0",
        warehouse.path(FACT),
    ]
    assert warehouse.read(FACT).count() == 2


def test_null_dimension_members_are_deduplicated_and_empty_batch_adds_no_rows(
    spark, tmp_path, warehouse
):
    label_columns = (
        "offer_type",
        "market",
        "city_name",
        "voivodeship",
        "offer_type_of_building",
    )
    null_offer = dict.fromkeys(
        (
            *label_columns,
            "longitude",
            "latitude",
            "population",
            "floor",
            "area",
            "rooms",
        )
    )
    for rows in (
        [],
        offers(null_offer, {}) * 2,
        offers(null_offer, null_offer | dict(month="May")),
    ):
        add_parquet_file(tmp_path, STAGED_OFFERS, rows)
    totals_df = queries.stream_star_load(
        spark, tmp_path, warehouse.root, StreamOptions(files_per_batch=1)
    )
    group_keys = [(1, "Pomerania"), (1, None), (5, None)]
    assert_same_rows(
        totals_df.collect(),
        [(2022, month, region, 1, 1, 300000.0) for month, region in group_keys],
    )
    assert [warehouse.read(dimension).count() for dimension in DIMENSIONS] == [2] * 5


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_latest_prices(spark, tmp_path)


def test_large_and_compressed_inbox_files_use_block_reader(
    spark, tmp_path, warehouse, written_plans
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "large [1].csv").write_text(
        make_csv_text([record(title="x" * 100_000)] * 170, [*record(), "title"])
    )
    (inbox / "small.csv.gz").write_bytes(
        gzip.compress(make_csv_text([record(price="2")]).encode())
    )
    status_df = queries.stream_import_files(
        spark, tmp_path, warehouse.root, inbox=inbox
    )
    assert sorted(status_df.select("file_name", "accepted").collect()) == [
        ("large [1].csv", 170),
        ("small.csv.gz", 1),
    ]
    assert any("FileScan text" in plan for _, plan in written_plans)


def test_small_price_batch_does_not_read_or_rewrite_base_table(
    spark, tmp_path, warehouse, written_plans
):
    add_parquet_file(
        tmp_path, STAGED_OFFERS, offers(*(dict(area=20 + i / 100) for i in range(5000)))
    )
    queries.stream_latest_prices(spark, tmp_path, warehouse.root)
    original_files = list_data_files(warehouse.path(prices.LATEST_PRICES))
    written_plans.clear()

    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(*[dict(area=20.0, month="May", price=1.0)] * 100, first_id=9001),
    )
    latest_rows = queries.stream_latest_prices(
        spark, tmp_path, warehouse.root, fold=False
    ).collect()
    assert len(latest_rows) == 5000 and max(latest_rows) == (
        9100,
        202205,
        1.0,
        101,
        300000.0,
    )
    assert list_data_files(warehouse.path(prices.LATEST_PRICES)) == original_files
    assert written_plans and not any(
        "latest_prices" in plan for _, plan in written_plans
    )

    delete_last_commit(warehouse)
    assert sorted(
        queries.stream_latest_prices(spark, tmp_path, warehouse.root).collect()
    ) == sorted(latest_rows)
    assert warehouse.read(
        prices.LATEST_PRICES
    ).count() == 5000 and not warehouse.holds_rows(prices.PRICE_UPDATES)


def test_small_offer_batch_does_not_shuffle_existing_facts(
    spark, tmp_path, warehouse, configure, written_plans
):
    add_parquet_file(
        tmp_path, STAGED_OFFERS, offers(*(dict(price=i * 1.37) for i in range(20_000)))
    )
    queries.stream_star_load(spark, tmp_path, warehouse.root)
    configure("spark.sql.autoBroadcastJoinThreshold", "30k")
    add_parquet_file(
        tmp_path, STAGED_OFFERS, offers(*(dict(price=i * 1.37) for i in range(-50, 50)))
    )
    assert (
        queries.stream_star_load(spark, tmp_path, warehouse.root).first().facts
        == 20_050
    )
    *_, plan = (plan for path, plan in written_plans if path == warehouse.path(FACT))
    plan_above_scan = plan[: plan.index(FACT.name)]
    assert plan_above_scan.rindex("LeftSemi, BuildRight") > plan_above_scan.rindex(
        "Exchange"
    )
