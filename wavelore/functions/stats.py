"""Estimation helpers: rounding from exact counts and era weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The survey's final weight changed when the cell-phone frame was added: rows
# of years from this one on carry the combined weight, earlier rows the
# landline weight.
DUAL_FRAME_FIRST_YEAR = 2011
DUAL_WEIGHT = "_DUALWT"
LANDLINE_WEIGHT = "_LANDWT"


def rounded_percent(hits: Column, total: Column, digits: int = 1) -> Column:
    """``100 * hits / total`` rounded half up to ``digits`` decimals.

    Rounded from the exact integer counts, so 28.5 always becomes 28.5 and
    never 28.499999 first; NULL when ``total`` is 0.
    """
    scale = 100 * 10**digits
    num = F.lit(2 * scale) * hits.cast("bigint") + total.cast("bigint")
    den = F.lit(2) * total.cast("bigint")
    # (num - num mod den) / den is an exact integer quotient: floor division
    # without going through a rounded floating-point ratio.
    steps = F.when(den > 0, (num - F.pmod(num, den)) / den)
    return steps.cast("double") / F.lit(float(10**digits))


def era_weight(
    year: Column,
    columns: set[str] | list[str],
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
    dual: str = DUAL_WEIGHT,
    landline: str = LANDLINE_WEIGHT,
) -> Column:
    """Each row's final weight as double: the dual-frame weight from
    ``first_dual_year`` on, the landline weight before.

    ``columns`` are the columns of the table at hand; a weight column the
    table lacks counts as NULL.
    """
    cols = set(columns)
    d = F.col(dual).cast("double") if dual in cols else F.lit(None).cast("double")
    ll = F.col(landline).cast("double") if landline in cols else F.lit(None).cast("double")
    return F.when(year >= first_dual_year, d).otherwise(ll)
