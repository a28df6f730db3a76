"""Tests for reading CSV exports as whole files and in blocks, using synthetic edge cases."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError
from flatstar.ingest import queries
from flatstar.ingest.bulk import REJECTED_LINES
from flatstar.schemas import EXPORT_FILES, OFFER_FIELDS
from flatstar.sources.exports import (
    WHOLE_FILE_BYTES,
    read_contents,
    read_export_lines,
    read_exports,
)
from tests.builders import NOON, add_parquet_file, make_csv_text, record
from tests.compare import assert_same_rows

EDGE_CASE_VALUES = [
    'a,"b"',
    "two\nlines",
    "crlf\r\n\r\nin it",
    '"',
    '\n"\n',
    "#\\",
    " padded ",
    "",
    "😀",
    "long\n" * 300,
]


@pytest.fixture
def contents():
    choice = random.Random(6).choice
    edge_cases = [
        record(
            city_name=choice(EDGE_CASE_VALUES),
            price=choice(EDGE_CASE_VALUES),
            latitude=choice(EDGE_CASE_VALUES),
        )
        for _ in range(40)
    ]
    return {
        "awkward": make_csv_text(edge_cases),
        "reordered": "\ufeff\n"
        + make_csv_text(
            [record(title="x")], ["title", *reversed(OFFER_FIELDS)]
        ).rstrip(),
        "ragged": 'price,area,price\n1\n\n1,2,3,4\r\n\r\n5" nail,6,7\n,\n',
        "header_only": "price,area\n",
        "empty": "",
    }


@pytest.fixture
def folder(tmp_path, contents):
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    return tmp_path


def parse_with_stdlib_csv(contents):
    for name, content in contents.items():
        header, *rows = [
            row
            for row in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline=""))
            if row
        ] or [[]]
        for record_no, row in enumerate(rows, 2):
            fields = dict(zip(header, row + [""] * len(header)))
            yield name, record_no, *(
                fields.get(field) or None for field in OFFER_FIELDS
            )


def collect_with_file_names(df):
    return [(delivery.rpartition("/")[2], *rest) for delivery, *rest in df.collect()]


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "in blocks"]
)
def test_records_match_stdlib_csv(spark, folder, contents, configure, whole_file_bytes):
    configure("spark.sql.files.maxPartitionBytes", "700")
    assert_same_rows(
        collect_with_file_names(read_exports(spark, folder, whole_file_bytes)),
        parse_with_stdlib_csv(contents),
    )


def test_records_from_content_column_match_stdlib_csv(spark, contents):
    files_df = spark.createDataFrame(
        [*contents.items(), ("null", None)], "name string, content string"
    )
    assert_same_rows(
        read_contents(files_df, whole_file_bytes=500).collect(),
        parse_with_stdlib_csv(contents),
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "in blocks"]
)
def test_line_reader_skips_first_line_and_empty_lines(
    spark, folder, contents, configure, whole_file_bytes
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines = [
        (name, line_no, line.removesuffix("\r"))
        for name, text in contents.items()
        for line_no, line in enumerate(text.split("\n")[1:], 2)
    ]
    assert_same_rows(
        collect_with_file_names(read_export_lines(spark, folder, whole_file_bytes)),
        filter(all, lines),
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["small", "large"]
)
def test_reads_gzip_file_regardless_of_size(
    spark, tmp_path, contents, whole_file_bytes
):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(contents["awkward"].encode()))
    expected = parse_with_stdlib_csv({"a.csv.gz": contents["awkward"]})
    assert_same_rows(
        collect_with_file_names(read_exports(spark, tmp_path, whole_file_bytes)),
        expected,
    )


def test_hidden_files_are_not_silently_skipped(spark, tmp_path, caplog):
    source_dir = tmp_path / "odd [name]"
    hidden_paths = [
        source_dir / "_q1.csv",
        source_dir / "deep" / "er" / ".q3.csv",
        source_dir / "_old" / "q4.csv",
    ]
    for path in (*hidden_paths, source_dir / "q2.csv", source_dir / "_SUCCESS"):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(make_csv_text([record()]))
    assert read_exports(spark, source_dir).count() == 1
    assert "3 skipped" in caplog.text and all(
        name in caplog.text for name in ("_q1.csv", ".q3.csv", "_old")
    )
    with pytest.raises(ValueError, match="can't be read"):
        read_exports(spark, hidden_paths[0])


def test_unterminated_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    monkeypatch.setattr("flatstar.sources.blocks.LONGEST_RECORD_BYTES", 1000)
    (tmp_path / "a.csv").write_text('price,area\n1,2\n"3,4\n' + "5,6\n" * 500)
    with pytest.raises(DataQualityError, match="record 3 of .*a.csv runs on"):
        read_exports(spark, tmp_path, whole_file_bytes=1000)


def test_small_files_with_skewed_sizes_produce_balanced_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for index in range(40 * parallelism):
        record_count = (
            5000 * parallelism if index == 0 else 100 if index < 3 * parallelism else 1
        )
        (tmp_path / f"{index}.csv").write_text(make_csv_text([record()] * record_count))
    partition_sizes = [
        row["count"]
        for row in read_exports(spark, tmp_path)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(partition_sizes) == parallelism
        and max(partition_sizes) < 2 * sum(partition_sizes) / parallelism
    )


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, tmp_path / "absent")


def test_layout_check_reports_missing_and_extra_fields(spark, tmp_path):
    header = ",".join(OFFER_FIELDS)
    csv_texts = [
        f"\ufeff\r\n{header}\r\n",
        header.replace("floor,", '"title",') + ",title",
        "P" + header[1:],
        None,
    ]
    add_parquet_file(
        tmp_path,
        EXPORT_FILES,
        [(index, "offers.csv", NOON, text) for index, text in enumerate(csv_texts)],
    )
    assert sorted(queries.export_layout_check(spark, tmp_path).collect()) == [
        (0, "", "", True, True),
        (1, "floor", "title,title", False, True),
        (2, "price", "Price", False, False),
        (3, header, "", False, False),
    ]


def test_bulk_load_rejects_invalid_records_without_repair(spark, tmp_path, warehouse):
    valid_records = [record(), record(floor="", area="")]
    invalid_records = [
        record(price=" 1"),
        record(rooms="2.0"),
        record(floor="256"),
        record(city_name="a,b"),
        record(month=""),
    ]
    add_parquet_file(
        tmp_path,
        EXPORT_FILES,
        [
            (-1, "a.csv", NOON, make_csv_text(valid_records + invalid_records)),
            (2, "b.csv", NOON, None),
        ],
    )
    counts_df = queries.bulk_load_offer_files(spark, tmp_path, warehouse.root)
    assert sorted(counts_df.collect()) == [(-1, 2, 5, 600000.0), (2, 0, 0, None)]
    expected_rejects = [
        ("-1", line_no, line)
        for line_no, line in enumerate(
            make_csv_text(invalid_records).splitlines()[1:], 4
        )
    ]
    assert sorted(warehouse.read(REJECTED_LINES).collect()) == expected_rejects
