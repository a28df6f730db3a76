"""Helpers for building complex predicates."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Requires at least one."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Requires at least one."""
    return reduce(operator.or_, conditions)


def is_among(column: Column | str, values: Collection) -> Column:
    """Return whether `column` is in `values`, where `None` matches null."""
    column = F.col(column) if isinstance(column, str) else column
    is_listed = column.isin([value for value in values if value is not None])
    return (is_listed | column.isNull()) if None in values else is_listed


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters read `expr` instead of recomputing it.

    Spark pushes a filter down by inlining the definitions of its columns. For a deeply nested expression,
    this duplicates work and can make planning take minutes. Filters on a generator's output stay above it.
    """
    return F.explode_outer(F.array(expr))
