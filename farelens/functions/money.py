"""Money arithmetic: exact means and the three kinds of rounding.

Prices are stored as doubles holding whole cents. Averages are taken as an
exact decimal sum divided by the count, so the result does not depend on the
order in which rows reach an aggregate (a plain ``avg`` over doubles does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any stored price; summed, Spark widens it to decimal(38, 2).
CENTS_DECIMAL = "decimal(28,2)"


def as_cents(price: Column) -> Column:
    """A price as an exact decimal of cents; NaN or an overflow becomes NULL."""
    return price.try_cast(CENTS_DECIMAL)


def exact_sum(price: Column) -> Column:
    """Aggregate: exact decimal sum of the non-NULL prices, as a double."""
    return F.sum(as_cents(price)).cast("double")


def exact_mean(price: Column) -> Column:
    """Aggregate: exact decimal sum of the non-NULL prices over their count.

    NULL when no price is present.
    """
    return F.try_divide(exact_sum(price), F.count(as_cents(price)))


def mean_when(condition: Column, price: Column) -> Column:
    """Aggregate: ``exact_mean`` over the rows where ``condition`` holds.

    Used to compute several horizons in one pass instead of one filter each.
    """
    return exact_mean(F.when(condition, price))


def mean_from_parts(total: Column, count: Column) -> Column:
    """Mean from a pre-aggregated exact sum and count (NULL when count is 0)."""
    return F.try_divide(total, count)


def whole_dollars(x: Column) -> Column:
    """Round to whole dollars, half to even (as pandas ``round``)."""
    return F.rint(x)


def one_decimal(x: Column) -> Column:
    """Round to one decimal, half to even on ``x * 10`` (as pandas ``round(1)``)."""
    return F.rint(x * 10) / 10


def round_cents(x: Column) -> Column:
    """Round a double to cents by its exact binary value, ties to even.

    ``format_number`` formats with Java's ``DecimalFormat`` (HALF_EVEN on the
    exact value), which is how Python's ``round(x, 2)`` behaves; Spark's
    ``round``/``bround`` go through the shortest decimal text and differ on
    values such as 175 * 0.0274.
    """
    return F.call_function("format_number", x, F.lit("0.00")).try_cast("double")
