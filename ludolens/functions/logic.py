"""Helpers for null-safe boolean flags and ordered conditional rules."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [expr.alias(name) for name, expr in columns.items()]


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return fill_null(flag, False)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Spark does not reuse subexpressions inside lambdas or branches."""
    return F.transform(F.array(value), func)[0]


def first_match(cases: Iterable[tuple[Any, Column]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching ``(result, condition)`` pair."""
    (result, condition), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for result, condition in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)
