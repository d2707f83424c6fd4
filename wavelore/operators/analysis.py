"""Questions asked of the all-years labelled table.

Every function takes the unified table (or a projection of it holding the
columns it reads) and returns a small aggregate.  Aggregations are partial
on the map side, so a province or year holding a large share of the rows
adds no skew to the shuffle: only one partial row per group and task moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelore.functions.stats import rounded_percent
from wavelore.survey import LABEL_SUFFIX

DEFAULT_VARIABLE = "HLTHRATE"
DEFAULT_LABELS: tuple[str, ...] = ("Fair", "Poor")
STATE_VARIABLE = "_PROV"
AGE_GROUP_VARIABLE = "_AGECAT"


def label_of(variable: str) -> str:
    return variable + LABEL_SUFFIX


def in_label_set(label: Column, labels: Sequence[str], ignore_case: bool) -> Column:
    """True where the label is one of ``labels`` (exact text unless
    ``ignore_case``)."""
    if ignore_case:
        return F.lower(label).isin([s.lower() for s in labels])
    return label.isin(list(labels))


def frequency(unified: DataFrame, variable: str = DEFAULT_VARIABLE) -> DataFrame:
    """Respondents per label of one variable over all years, largest first;
    NULL is its own group."""
    return (
        unified.groupBy(F.col(label_of(variable)).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("label").asc_nulls_last())
    )


def frequency_by_year(unified: DataFrame, variable: str = DEFAULT_VARIABLE) -> DataFrame:
    """Respondents per year and label; NULL is its own label."""
    return (
        unified.groupBy("YEAR", F.col(label_of(variable)).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("YEAR", F.col("label").asc_nulls_last())
    )


def respondents_by_state_year(unified: DataFrame, state: str = STATE_VARIABLE) -> DataFrame:
    """Respondents per province label and year; NULL is a group."""
    return (
        unified.groupBy(F.col(label_of(state)).alias("state"), "YEAR")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("YEAR", F.col("state").asc_nulls_last())
    )


def _share(unified: DataFrame, keys: list[Column], variable: str, labels, ignore_case: bool) -> DataFrame:
    lbl = F.col(label_of(variable))
    return unified.where(lbl.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_label_set(lbl, labels, ignore_case)).alias("hits"),
    )


def prevalence_top_k(
    unified: DataFrame,
    variable: str = DEFAULT_VARIABLE,
    labels: Sequence[str] = DEFAULT_LABELS,
    ignore_case: bool = False,
    k: int = 20,
    state: str = STATE_VARIABLE,
) -> DataFrame:
    """Share of labelled answers in ``labels`` by province and year, the
    ``k`` highest: ``state, YEAR, pct``.

    Rows without a label for ``variable`` are left out; a NULL province is a
    group.  ``pct`` is rounded half up to one decimal from exact counts.
    Ties go by year, then province with NULL last.
    """
    g = _share(unified, [F.col(label_of(state)).alias("state"), F.col("YEAR")], variable, labels, ignore_case)
    return (
        g.select("state", "YEAR", rounded_percent(F.col("hits"), F.col("n")).alias("pct"))
        .orderBy(F.col("pct").desc(), F.col("YEAR").asc(), F.col("state").asc_nulls_last())
        .limit(k)
    )


def prevalence_trend(
    unified: DataFrame,
    variable: str = DEFAULT_VARIABLE,
    labels: Sequence[str] = DEFAULT_LABELS,
    ignore_case: bool = False,
) -> DataFrame:
    """The same share per year, ascending; years without any label drop out."""
    g = _share(unified, [F.col("YEAR")], variable, labels, ignore_case)
    return g.select("YEAR", rounded_percent(F.col("hits"), F.col("n")).alias("pct")).orderBy("YEAR")


def prevalence_by_age_group(
    unified: DataFrame,
    variable: str = DEFAULT_VARIABLE,
    labels: Sequence[str] = DEFAULT_LABELS,
    ignore_case: bool = False,
    group: str = AGE_GROUP_VARIABLE,
) -> DataFrame:
    """The share per year and age-group label (NULL group included):
    ``YEAR, age_group, n, pct``."""
    g = _share(
        unified, [F.col("YEAR"), F.col(label_of(group)).alias("age_group")], variable, labels, ignore_case
    )
    return g.select(
        "YEAR", "age_group", "n", rounded_percent(F.col("hits"), F.col("n")).alias("pct")
    ).orderBy("YEAR", F.col("age_group").asc_nulls_last())


def analysis_extract(
    unified: DataFrame,
    year: int = 2024,
    variable: str = DEFAULT_VARIABLE,
    below: float = 7,
    first_dual_year: int = 2011,
    state: str = STATE_VARIABLE,
) -> DataFrame:
    """Valid answers of one year ready for export: ``state, <variable>,
    weight`` with the era's weight.  A preview is this with a limit."""
    weight = "_DUALWT" if year >= first_dual_year else "_LANDWT"
    return unified.where((F.col("YEAR") == year) & (F.col(variable) < below)).select(
        F.col(label_of(state)).alias("state"),
        F.col(variable),
        F.col(weight).cast("float").alias("weight"),
    )
