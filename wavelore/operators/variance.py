"""Standard errors that follow the sample design.

Respondents are drawn in sampling units within strata.  The variance of an
estimate is that of the units' totals of its scores within each stratum;
units whose rows are all left out of an estimate still count, with a total
of zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelore.functions.stats import DUAL_FRAME_FIRST_YEAR
from wavelore.operators.weighted import stacked

STRATUM, UNIT = "_STSTR", "_PSU"


def units_per_stratum(cells: DataFrame) -> DataFrame:
    """``YEAR, stratum, units`` over rows with ``YEAR, stratum, unit``."""
    return cells.groupBy("YEAR", "stratum").agg(F.count_distinct("unit").alias("units"))


def stratum_variance(total: Column, units: Column) -> Column:
    """What a stratum adds to a variance, aggregated over the ``total`` of each
    unit with kept rows; ``units`` is the number of all its units.

    Squared differences from the mean of the units at hand are corrected for
    the units with a total of zero.  A single unit adds its squared total.
    """
    here, mean = F.count(total), F.avg(total)
    squares = F.var_pop(total) * here + mean * mean * here * (units - here) / units
    return F.when(units > 1, squares * units / (units - 1)).otherwise(mean * mean)


def design_based_prevalence(
    waves: Mapping[str, DataFrame],
    variable: str = "HLTHRATE",
    valid_codes: Sequence[int] = (1, 2, 3, 4, 5),
    hit_codes: Sequence[int] = (4, 5),
    province: str = "_PROV",
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Weighted percentage of ``hit_codes`` among valid answers by province and
    year with its standard error and 95% interval:
    ``province, YEAR, n, pct, se, low, high``.

    Respondents are read once and summed by sampling unit; everything after
    works on those sums.
    """
    x = F.col(variable)
    kept, hit = x.isin([float(c) for c in valid_codes]), x.isin([float(c) for c in hit_codes])
    cells = (
        stacked(waves, [variable, province, STRATUM, UNIT], first_dual_year)
        .groupBy(F.col(province).cast("int").alias("province"), "YEAR", F.col(STRATUM).alias("stratum"), F.col(UNIT).alias("unit"))
        .agg(
            F.count_if(kept).alias("n"),
            F.sum(F.when(kept, F.col("w"))).alias("w"),
            F.sum(F.when(kept, F.when(hit, F.col("w")).otherwise(0.0))).alias("hits"),
        )
    )
    answered = cells.where("n > 0")
    shares = answered.groupBy("province", "YEAR").agg(
        F.sum("n").alias("n"), F.sum("w").alias("all_w"), (F.sum("hits") / F.sum("w")).alias("p")
    )
    total = (F.col("hits") - F.col("p") * F.col("w")) / F.col("all_w")
    variances = (
        answered.drop("n")
        .join(shares.drop("n"), ["province", "YEAR"])
        .join(units_per_stratum(cells), ["YEAR", "stratum"])
        .groupBy("province", "YEAR", "stratum", "units")
        .agg(stratum_variance(total, F.col("units")).alias("variance"))
        .groupBy("province", "YEAR")
        .agg((100.0 * F.sqrt(F.sum("variance"))).alias("se"))
    )
    pct, margin = 100.0 * F.col("p"), 1.96 * F.col("se")
    return (
        shares.join(variances, ["province", "YEAR"])
        .select(
            "province",
            "YEAR",
            "n",
            pct.alias("pct"),
            "se",
            F.greatest(pct - margin, F.lit(0.0)).alias("low"),
            F.least(pct + margin, F.lit(100.0)).alias("high"),
        )
        .orderBy("YEAR", "province")
    )
