"""End-to-end tests from CSV to reports, using thirteen synthetic records and hand-calculated expected values."""

import pytest

from flatstar.errors import DataQualityError, StepFailedError
from flatstar.ingest.importer import import_records
from flatstar.plans.build import build_warehouse, control_totals
from flatstar.reports import queries as reports
from flatstar.schemas import DIM_DATE, DIM_LOCATION, REJECTS, STAGING, STAR_TABLES
from flatstar.sources.deliveries import DeliveryFiles
from tests.builders import make_csv_text, record
from tests.compare import assert_same_rows

KRAKOW = dict(
    city_name="Kraków",
    voivodeship="Lesser Poland",
    population="766739",
    longitude="19.94",
    latitude="50.06",
)
WARSAW = dict(
    city_name="WARSZAWA",
    voivodeship="Masovia",
    population="1790658",
    longitude="21.01",
    latitude="52.23",
)
RESALE = dict(offer_type="agency", market="aftermarket")
HOUSE = dict(offer_type_of_building="House", month="March")
RECORDS = [
    record(**KRAKOW),
    record(**KRAKOW),
    record(
        **KRAKOW,
        **RESALE,
        price="422300,5",
        floor="",
        area="4223",
        rooms="3",
        month="February",
    ),
    record(price_per_meter=""),
    record(month=""),
    record(rooms="300", floor=" inf"),
    record(price="250000", floor="-1"),
    record(price="200000", area="", month="March"),
    record(
        **WARSAW, **RESALE, **HOUSE, price="900000", floor="1", area="150", rooms="6"
    ),
    record(price="1,234.5"),
    record(year="99999"),
    record(
        **WARSAW, **RESALE, **HOUSE, price="600000", floor="0", area="1500", rooms="4"
    ),
    record(
        price="330000",
        offer_type="agency",
        area="50",
        rooms="3.9",
        offer_type_of_building="",
        month="April",
    ),
]
EXPECTED_ROW_COUNTS = dict(
    staging=8,
    rejects=5,
    dim_offer=2,
    dim_market=2,
    dim_date=4,
    dim_location=3,
    dim_property=7,
    fact_offer_snapshot=6,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    path = tmp_path_factory.mktemp("exports") / "offers.csv"
    path.write_bytes(make_csv_text(RECORDS).encode())
    return str(path)


@pytest.fixture(scope="module")
def built(spark, source):
    return build_warehouse(spark, source, None)


def get_row_counts(warehouse):
    totals_df = control_totals(warehouse, (STAGING, REJECTS, *STAR_TABLES))
    return dict(totals_df.select("table_name", "row_count").collect())


def collect_rounded(df):
    return [
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    ]


def test_build_populates_all_tables_and_is_idempotent(spark, source, built):
    assert get_row_counts(built) == EXPECTED_ROW_COUNTS
    initial_rows = {
        table: built.read(table).collect() for table in (STAGING, REJECTS, *STAR_TABLES)
    }
    rebuilt = build_warehouse(spark, source, built.root, " ALL ")
    for table, rows in initial_rows.items():
        assert_same_rows(rebuilt.read(table).collect(), rows)


def test_rejects_include_record_number_stage_and_reasons(built):
    def format_reason(field, raw_value):
        return f"  {field}: Missing or invalid (raw value: '{raw_value}')"

    assert_same_rows(
        built.read(REJECTS)
        .select("record_no", "stage", "failed_fields", "reasons", "floor")
        .collect(),
        [
            (5, "parse", "price_per_meter", format_reason("price_per_meter", ""), "2"),
            (6, "constraint", "month", None, "2"),
            (
                7,
                "parse",
                "floor,rooms",
                f"{format_reason('floor', 'inf')}\n{format_reason('rooms', '300')}",
                " inf",
            ),
            (11, "parse", "price", format_reason("price", "1,234.5"), "2"),
            (12, "constraint", "year", None, "2"),
        ],
    )


def test_import_report_samples_only_parse_rejects(spark, source, warehouse):
    report = import_records(DeliveryFiles.at(spark, source).records(), warehouse)
    assert [reject.record_no for reject in report.sample] == [5, 7, 11]
    assert str(report).startswith("8 inserted, 5 rejected, 13 in total")
    assert "price_per_meter: [EMPTY]" in str(report)


def test_date_keys_are_chronological_and_capitals_are_flagged(built):
    dates = (
        built.read(DIM_DATE)
        .orderBy("date_key")
        .select("label", "quarter_label")
        .collect()
    )
    assert dates[0] == ("January 2022", "Q1 2022") and dates[3] == (
        "April 2022",
        "Q2 2022",
    )
    statuses = dict(built.read(DIM_LOCATION).select("city", "status_code").collect())
    assert statuses == {"WARSZAWA": 1, "Kraków": 2, "Gdynia": 3}


def test_steps_run_individually_populate_catalog_database(spark, source, tmp_path):
    for step in ("Import", "Schema", "Data"):
        build_warehouse(spark, source, tmp_path, step, database="housing")
    assert spark.sql(
        "SELECT count(*), sum(price) FROM housing.fact_offer_snapshot"
    ).first() == (6, 2102300.5)


def test_errors_identify_failed_step(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown step"):
        build_warehouse(spark, None, tmp_path, "load")
    with pytest.raises(StepFailedError, match="step 'import' failed: no exports"):
        build_warehouse(spark, tmp_path / "absent.csv", tmp_path)
    with pytest.raises(StepFailedError, match="step 'data' failed: staging is missing"):
        build_warehouse(spark, None, tmp_path, "data")
    assert not list(tmp_path.iterdir())


def test_build_fails_when_fact_table_is_empty(spark, tmp_path):
    (tmp_path / "offers.csv").write_text(make_csv_text([record(price="")]))
    with pytest.raises(StepFailedError, match="the fact is empty") as exc_info:
        build_warehouse(spark, tmp_path / "offers.csv", tmp_path / "warehouse")
    assert isinstance(exc_info.value.__cause__, DataQualityError)
