"""Ad hoc cube queries: aggregation of stored cells and drill-through to the underlying facts."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.cube.members import CAPTIONS, get_member_captions, member_key, member_text
from flatstar.cube.store import ATTRIBUTES, CUBE_CELLS
from flatstar.cube.totals import HIERARCHIES, drill_down
from flatstar.functions.logic import is_among
from flatstar.operators.relational import join_null_safe
from flatstar.schemas import DIM_DATE
from flatstar.sources.warehouse import get_partition_values
from flatstar.star.model import (
    MEASURES,
    PARTIAL_SUMS,
    Star,
    sum_measures,
    get_dimensions_for,
    mean_price,
    mean_rate,
)

DERIVED_MEASURES = {"avg_price": mean_price, "avg_price_m2": mean_rate}


@dataclass(frozen=True)
class CubeRequest:
    """Specification of a cube query.

    Attributes:
        by: attributes to group by, without subtotals. Grouping by quarter or month also groups by year.
        drill: hierarchies to expand with subtotals, each down to the given level, e.g. `{"time": "quarter"}`.
            Each adds a `<hierarchy>_level` column.
        where: filters that map attributes to the members to keep. `None` matches null values.
            Quarters and months are either numbers, which match in every year, or strings such as `2022-3`.
        measures: any of `MEASURES` and `DERIVED_MEASURES`.
    """

    by: Sequence[str] = ()
    drill: Mapping[str, str] = field(default_factory=dict)
    where: Mapping[str, Collection] = field(default_factory=dict)
    measures: Sequence[str] = MEASURES

    def __post_init__(self) -> None:
        get_dimensions_for([*self.by, *self.where])
        for hierarchy, level in self.drill.items():
            if level not in HIERARCHIES.get(hierarchy, ()):
                raise ValueError(
                    f"{level!r} is no level of a hierarchy {hierarchy!r}; there are {HIERARCHIES}"
                )
        valid_measures = (*MEASURES, *DERIVED_MEASURES)
        if not self.measures or set(self.measures) - set(valid_measures):
            raise ValueError(f"measures must be some of {', '.join(valid_measures)}")
        if len(set(self.shown)) < len(self.shown) or len(set(self.by)) < len(self.by):
            raise ValueError(
                f"an attribute can be shown only once: {', '.join(self.shown)}"
            )

    @property
    def axes(self) -> dict[str, tuple[str, ...]]:
        """The requested levels of each hierarchy, keyed by level column name."""
        return {
            f"{hierarchy}_level": HIERARCHIES[hierarchy][
                : HIERARCHIES[hierarchy].index(level) + 1
            ]
            for hierarchy, level in self.drill.items()
        }

    @property
    def breakdown(self) -> list[str]:
        """The distinct key columns of the `by` attributes."""
        return list(
            dict.fromkeys(
                name for attribute in self.by for name in member_key(attribute)
            )
        )

    @property
    def shown(self) -> list[str]:
        """The attribute columns in the query result."""
        return [
            *self.breakdown,
            *(name for levels in self.axes.values() for name in levels),
        ]


def execute_request(request: CubeRequest, cells: DataFrame, star: Star) -> DataFrame:
    """Return the non-empty cells for `request`, sorted by member with each total before its detail rows.

    Caption columns follow their attributes. Only the dimension tables of `star` are read. Filtering on a member
    that is missing from them raises an error.
    """
    for attribute, members in request.where.items():
        predicate = _member_filter(star, attribute, members)
        cells = cells.where(predicate)
        if attribute in DIM_DATE.columns:
            months = get_partition_values(
                CUBE_CELLS, star.table(DIM_DATE).where(predicate)
            )
            cells = cells.where(is_among(CUBE_CELLS.partition_by, months))
    if request.axes:
        # Subtotals duplicate every row once per level, so pre-aggregate the cells to the output grain.
        cells = cells.groupBy(*request.shown).agg(*sum_measures(PARTIAL_SUMS))
    totals = drill_down(
        cells, request.axes, *map(_measure, request.measures), by=request.breakdown
    )
    return (
        _with_captions(totals, star).orderBy(*request.shown, *request.axes)
        if request.shown
        else totals
    )


def drill_through(
    star: Star, where: Mapping[str, Collection], attributes: Sequence[str]
) -> DataFrame:
    """Return the fact rows matching `where` (see `CubeRequest`), with the requested `attributes`."""
    for attribute, members in where.items():
        (dimension,) = get_dimensions_for([attribute])
        star = star.restricted(dimension, _member_filter(star, attribute, members))
    return star.facts_with(*ATTRIBUTES).select(*attributes, "area", "price")


def _member_filter(star: Star, attribute: str, members: Collection) -> Column:
    is_year_qualified = len(member_key(attribute)) > 1 and any(
        isinstance(member, str) for member in members
    )
    member_col = member_text(attribute) if is_year_qualified else F.col(attribute)
    star.require_members(attribute, members, member_col)
    return is_among(member_col, members)


def _with_captions(totals: DataFrame, star: Star) -> DataFrame:
    columns = totals.columns
    for attribute, label_col in CAPTIONS.items():
        if attribute in columns and label_col not in columns:
            totals = join_null_safe(
                totals,
                get_member_captions(star, attribute),
                member_key(attribute),
                "left",
            )
            columns = [
                name
                for column in columns
                for name in ([column, label_col] if column == attribute else [column])
            ]
    return totals.select(*columns)


def _measure(name: str) -> Column:
    return (
        DERIVED_MEASURES[name]()
        if name in DERIVED_MEASURES
        else F.sum(name).alias(name)
    )
