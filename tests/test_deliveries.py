"""Tests that staged rows keep stable IDs across imports, using synthetic files."""

import logging
from datetime import timedelta

import pytest

from flatstar.cleansing.queries import apply_area_reviews
from flatstar.ingest import queries
from flatstar.schemas import AREA_REVIEWS, EXPORT_FILES, RAW_OFFERS, STAGING
from flatstar.sources.deliveries import DeliveryFiles
from flatstar.sources.paths import StoragePath
from tests.builders import NOON, add_parquet_file, make_csv_text, frame, record
from tests.compare import assert_same_rows


def make_export_row(file_id, records):
    return (
        file_id,
        "offers.csv",
        NOON + timedelta(hours=file_id),
        make_csv_text(records),
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.import_offer_files,
        queries.bulk_load_offer_files,
        queries.reject_quarantine,
    ],
)
def test_import_is_idempotent_across_spark_configs(
    spark, tmp_path, warehouse, configure, job
):
    batches = {
        batch_id: [record(area=f"{batch_id}.{index // 2}") for index in range(600)]
        for batch_id in range(1, 6)
    }
    for batch_id, records in batches.items():
        add_parquet_file(tmp_path, EXPORT_FILES, [make_export_row(batch_id, records)])
        metadata_rows = [
            dict(batch_id=batch_id, record_no=index // 2, received_at=NOON)
            for index in range(600)
        ]
        add_parquet_file(
            tmp_path,
            RAW_OFFERS,
            [metadata | fields for metadata, fields in zip(metadata_rows, records)],
        )
    job(spark, tmp_path, warehouse.root)
    initial_rows = warehouse.read(STAGING).collect()
    assert len({row.row_id for row in initial_rows}) == 3000
    assert all(
        row.delivery == str(int(row.area)) and row.loaded_at.date() == NOON.date()
        for row in initial_rows
    )
    add_parquet_file(
        warehouse.root,
        AREA_REVIEWS,
        [(1, initial_rows[1234].row_id, NOON, "keep", None)],
    )

    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.files.maxPartitionBytes", "20k")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    job(spark, tmp_path, warehouse.root)
    assert_same_rows(warehouse.read(STAGING).collect(), initial_rows)
    assert (
        apply_area_reviews(spark, warehouse.root).where("source = 'kept'").first().area
        == initial_rows[1234].area
    )


def test_logged_reject_sample_starts_with_lowest_file_id(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "flatstar")
    add_parquet_file(
        tmp_path,
        EXPORT_FILES,
        [make_export_row(file_id, [record(price="")] * 19) for file_id in (10, 2)],
    )
    queries.import_offer_files(spark, tmp_path)
    logged_rejects = [
        line for line in caplog.text.splitlines() if line.startswith("record ")
    ]
    assert logged_rejects == [
        *(f"record {record_no} of 2" for record_no in range(2, 21)),
        "record 2 of 10",
    ]


def test_landed_files_use_flat_directory_and_preserve_ids(spark):
    files = [
        make_export_row(file_id, [record(price=str(file_id))])
        for file_id in range(-20, 80, 3)
    ]
    landed = DeliveryFiles.land(
        frame(spark, EXPORT_FILES, [*files, (500, "open end", NOON, "price\n500\r")])
    )
    landing_dir = StoragePath(spark, landed.source)
    assert landing_dir.count("*.txt") == len(files) + 1 and not landing_dir.count("*/*")
    expected = [
        *(
            (str(file_id), str(file_id), loaded_at)
            for file_id, _, loaded_at, _ in files
        ),
        ("500", "500\r", NOON),
    ]
    assert_same_rows(
        landed.records().select("delivery", "price", "loaded_at").collect(), expected
    )


def test_empty_input_returns_no_records(spark):
    assert DeliveryFiles.land(frame(spark, EXPORT_FILES, [])).records().isEmpty()
