"""Numeric string parsing and safe arithmetic that returns null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import ColumnOrName, column, fill_null

MIN_CORRELATION_PAIRS = 10
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer string such as ``749`` or ``-749.0`` as a bigint; return null for other text.

    Scientific notation is accepted because Spark renders JSON 20000000.0 as ``2.0E7`` in a string field.
    """
    text = column(text)
    is_integer = text.rlike(r"\A-?[0-9]+\z")
    is_float = text.rlike(r"\A-?[0-9]+\.(0+|[0-9]+E[0-9]+)\z")
    number = text.try_cast("double")
    return F.when(is_integer, text.try_cast("bigint")).when(
        is_float & (number % 1 == 0), number.try_cast("bigint")
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal (``9.99``) or Spark's scientific notation (``1.0E-4``) as a double; otherwise return null."""
    text = column(text)
    return F.when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+(E-?[0-9]+)?)?\z"), text.try_cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0. Dividing last keeps thresholds exact."""
    return F.try_divide(column(part) * 100.0, total)


def percent_where(condition: ColumnOrName) -> Column:
    """Compute the percentage of rows in a group that match the condition, or null if there are no rows."""
    return percent(F.count_if(condition), F.count("*"))


def mean_or_zero(value: ColumnOrName) -> Column:
    """Compute the mean of a group's non-null values, or 0 if there are none."""
    return fill_null(F.avg(value), 0.0)


def pearson_correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate: Pearson's r over complete pairs; null with too few of them or a constant side."""
    both_not_null = column(left).isNotNull() & column(right).isNotNull()
    left = F.when(both_not_null, column(left))
    right = F.when(both_not_null, column(right))
    is_defined = (
        (F.count(left) >= MIN_CORRELATION_PAIRS)
        & (F.min(left) < F.max(left))
        & (F.min(right) < F.max(right))
    )
    # In ANSI mode, Spark's built-in corr raises a division-by-zero error if either column is constant.
    return F.when(
        is_defined,
        F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        ),
    )


def approx_quantiles(value: ColumnOrName, **probabilities: float) -> list[Column]:
    """Build one approximate quantile aggregate per keyword. All share one sketch and return observed values."""
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), column(value))
