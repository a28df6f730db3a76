"""Explicit schemas for the input, staging and star schema tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, partitioning and on-disk sort order.

    Star schema tables also declare constraints for the audits: `optional` lists the only nullable columns,
    and `widths` gives the maximum string lengths, in code points, that downstream tools expect.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Define an unpartitioned table with the schema of `df`."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in order and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self.columns.items())
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table. The first column is the surrogate key and `identity` is the natural key."""

    identity: tuple[str, ...]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(self.columns)[1:]


# The fields of an export record, in export order, with their staging types.
OFFER_FIELDS = {
    "price": "double",
    "price_per_meter": "double",
    "offer_type": "string",
    "floor": "smallint",
    "area": "double",
    "rooms": "smallint",
    "offer_type_of_building": "string",
    "market": "string",
    "city_name": "string",
    "voivodeship": "string",
    "month": "string",
    "year": "smallint",
    "population": "int",
    "longitude": "double",
    "latitude": "double",
}
RAW_FIELDS = dict.fromkeys(OFFER_FIELDS, "string")
TEXT_FIELDS = tuple(name for name, dtype in OFFER_FIELDS.items() if dtype == "string")
NUMERIC_FIELDS = tuple(name for name in OFFER_FIELDS if name not in TEXT_FIELDS)

# Staging constraints: nullable fields, maximum string length and inclusive integer ranges.
OPTIONAL_FIELDS = ("floor", "area", "offer_type_of_building")
MAX_TEXT_LENGTH = 50
INTEGER_RANGES = {
    "floor": (0, 255),
    "rooms": (0, 255),
    "year": (-(2**15), 2**15 - 1),
    "population": (-(2**31), 2**31 - 1),
}

EXPORT_FILES = Table(
    "export_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)
RAW_OFFERS = Table(
    "raw_offers",
    {
        "batch_id": "bigint",
        "record_no": "bigint",
        "received_at": "timestamp_ntz",
        **RAW_FIELDS,
    },
)
STAGED_OFFERS = Table(
    "staged_offers", {"row_id": "bigint", "loaded_at": "timestamp_ntz", **OFFER_FIELDS}
)
AREA_REVIEWS = Table(
    "area_reviews",
    {
        "review_id": "bigint",
        "row_id": "bigint",
        "reviewed_at": "timestamp_ntz",
        "verdict": "string",
        "checked_area": "double",
    },
)
CITY_STATUSES = Table(
    "city_statuses",
    {"city_name": "string", "status_code": "int", "status_label": "string"},
)

# Ingestion outputs: staged offers and rejected records, each traceable to its delivery and record number.
STAGING = Table(
    "staging", {"delivery": "string", "record_no": "bigint", **STAGED_OFFERS.columns}
)
VALIDATION_COLUMNS = {"stage": "string", "failed_fields": "string", "reasons": "string"}
REJECTS = Table(
    "rejects",
    {"delivery": "string", "record_no": "bigint", **VALIDATION_COLUMNS, **RAW_FIELDS},
)

DIM_OFFER = Dimension(
    "dim_offer",
    {"offer_key": "bigint", "offer_type": "string"},
    identity=("offer_type",),
    widths={"offer_type": 64},
)
DIM_MARKET = Dimension(
    "dim_market",
    {"market_key": "bigint", "market_label": "string"},
    identity=("market_label",),
    widths={"market_label": 16},
)
DIM_DATE = Dimension(
    "dim_date",
    {
        "date_key": "bigint",
        "label": "string",
        "year_month": "int",
        "year": "int",
        "month": "int",
        "month_label": "string",
        "quarter": "smallint",
        "quarter_label": "string",
    },
    identity=("year", "month"),
    optional=("quarter_label",),
    widths={"label": 32, "month_label": 16, "quarter_label": 7},
)
DIM_LOCATION = Dimension(
    "dim_location",
    {
        "location_key": "bigint",
        "country": "string",
        "city": "string",
        "region": "string",
        "longitude": "double",
        "latitude": "double",
        "population": "int",
        "status_code": "int",
        "status_label": "string",
    },
    identity=("city", "region"),
    optional=("country", "status_code"),
    widths={"country": 64, "city": 64, "region": 64, "status_label": 16},
)
DIM_PROPERTY = Dimension(
    "dim_property",
    {
        "property_key": "bigint",
        "property_type": "string",
        "floor": "smallint",
        "area_category": "string",
        "area_code": "int",
        "rooms_category": "string",
    },
    identity=("property_type", "floor", "area_code", "rooms_category"),
    optional=("property_type", "floor", "area_category", "area_code"),
    widths={"property_type": 64, "area_category": 6, "rooms_category": 2},
)
DIMENSIONS = (DIM_OFFER, DIM_MARKET, DIM_DATE, DIM_LOCATION, DIM_PROPERTY)
CITY_KEY_COLUMNS = list(DIM_LOCATION.identity)
FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

FACT = Table(
    "fact_offer_snapshot",
    {**dict.fromkeys(FACT_KEYS, "bigint"), "area": "double", "price": "double"},
    optional=("area",),
)
# The fact table as written by loads: partitioned by month, so one month can be read or overwritten on its own,
# and sorted by location to enable data skipping when filtering by city.
MONTHLY_FACT = Table(
    FACT.name,
    {**FACT.columns, "year_month": "int"},
    partition_by="year_month",
    sort_by=("location_key",),
)
STAR_TABLES = (*DIMENSIONS, MONTHLY_FACT)
# One row with an upper bound for each foreign key of the pre-existing facts. Keys of newly loaded facts always resolve.
FACT_MAX_KEYS = Table("fact_key_limits", dict.fromkeys(FACT_KEYS, "bigint"))
