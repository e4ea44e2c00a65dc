"""Reading quoted price texts such as ``$1,250``, ``TRY 45,120`` or ``EUR 99.50``.

The rules are deliberately naive and kept as the collector applies them:

* currency: after leading white space (Unicode, no-break space included) a
  ``$`` means USD, three ASCII capitals are the code, anything else is USD;
  so ``€100`` and ``100 EUR`` count as USD and case matters;
* amount: every character but ASCII digits and ``.`` is dropped, and what is
  left must hold a digit and at most one dot; ``1.234,56`` reads 1.23456 and
  the sign of ``-$50`` is lost;
* verdict: ``missing`` for a NULL price, ``unparseable`` when no amount can be
  read, otherwise ``ok`` (zero is a valid price).

Each rule costs one regular expression per price: ``currency_token`` and
``amount_digits`` read the text, and the rest is plain string arithmetic on
their results. They are column expressions, so they also work on lambda
variables inside ``transform`` over arrays of offers; there, compute the two
tokens in one ``transform`` and derive the rest in the next, because Spark
does not share repeated subexpressions inside a lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
MISSING = "missing"
UNPARSEABLE = "unparseable"


def currency_token(price: Column) -> Column:
    """``$``, a three-capital code, or '' at the start of the text after white space."""
    return F.regexp_extract(price, r"(?U)^\s*(\$|[A-Z]{3})", 1)


def currency_from_token(price: Column, token: Column) -> Column:
    """Source currency from ``currency_token``: NULL price, USD, or the code."""
    return (
        F.when(price.isNull(), F.lit(None).cast("string"))
        .when((token == "") | (token == "$"), F.lit("USD"))
        .otherwise(token)
    )


def amount_digits(price: Column) -> Column:
    """The ASCII digits and dots of the text, in order."""
    return F.regexp_replace(price, r"[^0-9.]", "")


def amount_from_digits(digits: Column) -> Column:
    """The number the kept characters spell, or NULL without a digit or with two dots."""
    dots = F.length(digits) - F.length(F.replace(digits, F.lit("."), F.lit("")))
    readable = (dots <= 1) & (F.length(digits) > dots)
    return F.when(readable, digits.try_cast("double"))


def verdict_from_amount(price: Column, amount: Column) -> Column:
    """``ok``, ``missing`` or ``unparseable`` given the parsed amount."""
    return (
        F.when(price.isNull(), F.lit(MISSING))
        .when(amount.isNull(), F.lit(UNPARSEABLE))
        .otherwise(F.lit(OK))
    )


def source_currency(price: Column) -> Column:
    """Three-letter source currency of a price text by the prefix rule."""
    return currency_from_token(price, currency_token(price))


def parsed_amount(price: Column) -> Column:
    """Numeric amount of a price text, or NULL when it cannot be read."""
    return amount_from_digits(amount_digits(price))


def verdict(price: Column) -> Column:
    """``ok``, ``missing`` or ``unparseable`` for one offer's price text."""
    return verdict_from_amount(price, parsed_amount(price))


def whole_number(text: Column) -> Column:
    """Integer value of a text after trimming white space; NULL if not one."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))
