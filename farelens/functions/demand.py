"""The demand signal: how much the mean 7-day fare exceeds the 30-day one.

The change is ``(t7 - t30) / t30 * 100`` in that order of operations. Reports
differ in how they treat a missing or zero mean, so each rule is its own
function; the label and the direction are shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.money import one_decimal

# Change in percent above which demand is Strong (below its negative, Weak).
DEMAND_THRESHOLD = 3.0


def _raw_change(t7: Column, t30: Column) -> Column:
    return F.try_divide(t7 - t30, t30) * 100


def change_kpi(t7: Column, t30: Column) -> Column:
    """Network KPI rule: 0 when t30 is 0, NULL when t30 is NULL or t7 is NULL."""
    return F.when(t30 == 0, F.lit(0.0)).otherwise(_raw_change(t7, t30))


def change_nonzero(t7: Column, t30: Column) -> Column:
    """Region and route rule: NULL when either mean is NULL or zero."""
    return F.when((t7 != 0) & (t30 != 0), _raw_change(t7, t30))


def change_rounded(t7: Column, t30: Column) -> Column:
    """Route summary rule: on whole-dollar means, rounded to one decimal.

    NULL when either mean is NULL or t30 is 0.
    """
    return one_decimal(F.when(t30 != 0, _raw_change(t7, t30)))


def demand_label(delta: Column, null_as_neutral: bool = True) -> Column:
    """'Strong' above +3 %, 'Weak' below -3 %, otherwise 'Neutral'.

    Exactly +-3 is Neutral. A NULL change is Neutral, or NULL when
    ``null_as_neutral`` is false. NaN never reaches here: every change is
    built with ``try_divide`` on non-NaN means.
    """
    label = (
        F.when(delta > DEMAND_THRESHOLD, F.lit("Strong"))
        .when(delta < -DEMAND_THRESHOLD, F.lit("Weak"))
        .otherwise(F.lit("Neutral"))
    )
    if null_as_neutral:
        return label
    return F.when(delta.isNotNull(), label)


def direction(delta: Column) -> Column:
    """'up' only when the change is above 0, otherwise 'down'."""
    return F.when(delta > 0, F.lit("up")).otherwise(F.lit("down"))
