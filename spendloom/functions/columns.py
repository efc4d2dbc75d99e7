"""Helpers for mixing SQL fragments with Column objects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def column(expression: Expression) -> Column:
    """Convert a SQL expression to a Column; return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Build aliased columns for `select` and `agg`, e.g. `aliased_columns(lines="count(*)")`."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def named_struct(**fields: Expression) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*aliased_columns(**fields))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true where none of the columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def total(value: Expression, where: Expression | None = None) -> Column:
    """Sum over the rows that match `where`, returning 0 instead of null if there are none."""
    filtered_value = (
        column(value) if where is None else F.when(column(where), column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))
