"""Builders for small test tables. All offers, towns and files are synthetic."""

import csv
import io
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flatstar.schemas import (
    DIM_DATE,
    DIM_LOCATION,
    DIM_MARKET,
    DIM_OFFER,
    DIM_PROPERTY,
    FACT,
    FACT_KEYS,
    OFFER_FIELDS,
    STAGED_OFFERS,
)

NOON = datetime(2022, 3, 1, 12)
DEFAULT_OFFER = {
    "price": 300000.0,
    "price_per_meter": 7500.0,
    "offer_type": "private",
    "floor": 2,
    "area": 40.0,
    "rooms": 2,
    "offer_type_of_building": "Block",
    "market": "primary",
    "city_name": "Gdynia",
    "voivodeship": "Pomerania",
    "month": "January",
    "year": 2022,
    "population": 246348,
    "longitude": 18.53,
    "latitude": 54.52,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def offers(*overrides, first_id=1):
    """Build one staged row per dict of overrides to the default offer, with IDs starting at `first_id`."""
    return [
        {"row_id": row_id, "loaded_at": NOON, **DEFAULT_OFFER, **row}
        for row_id, row in enumerate(overrides, first_id)
    ]


def record(**overrides):
    """Return the default offer as a raw record of strings, with `overrides` applied."""
    return {name: str(value) for name, value in DEFAULT_OFFER.items()} | overrides


def make_csv_text(records, header=tuple(OFFER_FIELDS)):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def fact(**overrides):
    return dict.fromkeys(FACT_KEYS, 1) | {"area": 50.0, "price": 500000.0} | overrides


def location(key, **overrides):
    town = {
        "country": "Poland",
        "city": f"Town {key}",
        "region": "North",
        "population": 1000 * key,
    }
    coordinates = {"longitude": 15.0 + key, "latitude": 52.0}
    return {
        "location_key": key,
        **town,
        **coordinates,
        "status_code": 3,
        "status_label": "Small town",
    } | overrides


def month(key):
    """Build the date dimension row for month `key`, where 1 is January 2020."""
    year = 2020 + (key - 1) // 12
    month_no = (key - 1) % 12 + 1
    name = f"{datetime(year, month_no, 1):%B}"
    quarter = (month_no + 2) // 3
    values = (
        key,
        f"{name} {year}",
        year * 100 + month_no,
        year,
        month_no,
        name,
        quarter,
        f"Q{quarter} {year}",
    )
    return dict(zip(DIM_DATE.columns, values))


def make_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def staged(spark, *overrides):
    return frame(spark, STAGED_OFFERS, offers(*overrides))


def add_parquet_file(data_dir, table, rows):
    """Add one Parquet file to a table in `data_dir`."""
    path = Path(data_dir, f"{table.name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path / f"{uuid.uuid4().hex}.parquet")


def write_star(data_dir, facts, **dimensions):
    """Write `facts` and small default dimensions, which can be overridden by table name. Return the directory."""
    default_dimensions = {
        DIM_OFFER: [(1, "private"), (2, "agency")],
        DIM_MARKET: [(1, "primary"), (2, "aftermarket")],
        DIM_DATE: [month(key) for key in range(1, 37)],
        DIM_LOCATION: [
            location(key, region="North" if key <= 3 else "South")
            for key in range(1, 7)
        ],
        DIM_PROPERTY: [
            (1, "Block", 2, "50-59", 5, "2"),
            (2, None, None, None, None, "4+"),
        ],
    }
    for table, rows in default_dimensions.items():
        add_parquet_file(data_dir, table, dimensions.get(table.name, rows))
    add_parquet_file(data_dir, FACT, facts)
    return str(data_dir)


def list_data_files(path):
    """Return the Parquet part files under `path`, so tests can detect rewrites."""
    return {file for file in Path(path).rglob("part-*.parquet")}
