"""Small helpers shared by the column functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def comparable(score: ColumnOrName) -> Column:
    """Return a ranking key with nine-decimal precision, so floating-point noise is ignored."""
    return F.rint(as_column(score) * 1e9)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Otherwise a downstream filter on the value is pushed down with a copy of the whole expression.
    """
    return F.explode(F.array(expr))
