"""Helpers for arrays of names. They avoid higher-order functions, which prevent whole-stage code generation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, column, fill_null
from ludolens.functions.text import contains_keyword


def coalesce_array(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def size_or_zero(items: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return fill_null(F.array_size(items), 0)


def first_or_default(names: ColumnOrName, default: str) -> Column:
    """Return the primary (first) name unchanged, or ``default`` if it is missing or null."""
    return fill_null(F.get(names, 0), default)


def distinct_names(names: ColumnOrName, keep_empty: bool = False) -> Column:
    """Return the distinct non-null names, excluding empty strings unless ``keep_empty`` is set."""
    excluded_values = [F.lit(None).cast("string")] + ([] if keep_empty else [F.lit("")])
    return F.array_except(coalesce_array(names), F.array(*excluded_values))


def set_equals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare two arrays as sets, including null elements; return null if either array is null."""
    left, right = column(left), column(right)
    return (left == right) | (
        F.sort_array(F.array_distinct(left)) == F.sort_array(F.array_distinct(right))
    )


def join_with_newlines(names: ColumnOrName) -> Column:
    """Join names with newlines so that one search covers them all without matching across elements."""
    return F.array_join(names, "\n")


def any_contains_keyword(
    names: ColumnOrName, keywords: Sequence[str], whole_words: bool = False
) -> Column:
    """Check whether any lowercased name contains one of ``keywords``; return false for a null array."""
    return contains_keyword(join_with_newlines(names), keywords, whole_words)
