"""Estimates on the delivered values with each era's final weight.

These read the respondent tables directly (doubles as delivered, not
narrowed to float), stacking the tables by name.  Point estimates only;
design-based variances are left to dedicated tools, for which
``design_summary`` prepares the strata.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelore.functions.stats import DUAL_FRAME_FIRST_YEAR, DUAL_WEIGHT, LANDLINE_WEIGHT, era_weight
from wavelore.operators.labelling import labelled_rows
from wavelore.sources.tables import YEAR_COLUMN
from wavelore.survey import LABEL_SUFFIX, Survey


def stacked(waves: Mapping[str, DataFrame], columns: Sequence[str], first_dual_year: int = DUAL_FRAME_FIRST_YEAR) -> DataFrame:
    """The wave tables stacked on ``YEAR``, the raw ``columns`` (NULL where
    a table lacks one) and the era weight ``w``."""
    parts = []
    for df in waves.values():
        have = set(df.columns)
        year = F.col(YEAR_COLUMN)
        exprs = [year.cast("smallint").alias("YEAR")]
        for c in columns:
            exprs.append(F.col(c) if c in have else F.lit(None).cast("double").alias(c))
        exprs.append(era_weight(year, have, first_dual_year).alias("w"))
        parts.append(df.select(*exprs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def respondents_by_year(waves: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered rows per file year, ascending, repeats included."""
    return stacked(waves, []).groupBy("YEAR").agg(F.count(F.lit(1)).alias("n")).orderBy("YEAR")


def weighted_estimates(
    waves: Mapping[str, DataFrame],
    variable: str = "HLTHRATE",
    valid_codes: Sequence[int] = (1, 2, 3, 4, 5),
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Weighted count and share per valid code and year:
    ``YEAR, code, n, weighted_total, share``; shares of a year sum to 1."""
    x = F.col(variable).try_cast("double")
    rows = stacked(waves, [variable], first_dual_year).where(
        x.isin([float(c) for c in valid_codes]) & ~F.isnan(x)
    )
    g = rows.groupBy("YEAR", x.cast("int").alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("weighted_total")
    )
    year_total = F.sum("weighted_total").over(Window.partitionBy("YEAR"))
    return g.select(
        "YEAR", "code", "n", "weighted_total", (F.col("weighted_total") / year_total).alias("share")
    ).orderBy("YEAR", "code")


def weighted_mean_by_year(
    waves: Mapping[str, DataFrame],
    variable: str = "WTKG",
    below: float = 7777,
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Weighted mean of a measured variable per year, missing and
    don't-know codes (``>= below``) left out: ``YEAR, n, mean``."""
    x = F.col(variable).try_cast("double")
    rows = stacked(waves, [variable], first_dual_year).where(x.isNotNull() & ~F.isnan(x) & (x < below))
    return (
        rows.groupBy("YEAR")
        .agg(F.count(F.lit(1)).alias("n"), (F.sum(F.col("w") * x) / F.sum("w")).alias("mean"))
        .orderBy("YEAR")
    )


def weighted_population_by_state(
    waves: Mapping[str, DataFrame], province: str = "_PROV", first_dual_year: int = DUAL_FRAME_FIRST_YEAR
) -> DataFrame:
    """Weighted respondent total per province code and year:
    ``province, YEAR, n, weighted_total``."""
    rows = stacked(waves, [province], first_dual_year)
    return (
        rows.groupBy(F.col(province).cast("int").alias("province"), "YEAR")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("weighted_total"))
        .orderBy("YEAR", "province")
    )


def design_summary(
    waves: Mapping[str, DataFrame],
    stratum: str = "_STSTR",
    psu: str = "_PSU",
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Sample design per year and stratum: ``YEAR, stratum, n, psus,
    weight_total`` on the delivered doubles."""
    rows = stacked(waves, [stratum, psu], first_dual_year)
    return (
        rows.groupBy("YEAR", F.col(stratum).cast("bigint").alias("stratum"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.col(psu)).alias("psus"),
            F.sum("w").alias("weight_total"),
        )
        .orderBy("YEAR", "stratum")
    )


def single_psu_strata(
    waves: Mapping[str, DataFrame],
    stratum: str = "_STSTR",
    psu: str = "_PSU",
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Strata whose rows of a year all come from one primary sampling unit:
    ``YEAR, stratum, psu, n, weight_total``.  Their variance can't be estimated."""
    return (
        stacked(waves, [stratum, psu], first_dual_year)
        .groupBy("YEAR", F.col(stratum).cast("bigint").alias("stratum"))
        .agg(
            F.min(psu).alias("least"),
            F.max(psu).alias("most"),
            F.count(F.lit(1)).alias("n"),
            F.sum("w").alias("weight_total"),
        )
        .where("least = most")
        .select("YEAR", "stratum", F.col("least").cast("bigint").alias("psu"), "n", "weight_total")
        .orderBy("YEAR", "stratum")
    )


def age_standardized_prevalence(
    waves: Mapping[str, DataFrame],
    variable: str = "HLTHRATE",
    valid_codes: Sequence[int] = (1, 2, 3, 4, 5),
    hit_codes: Sequence[int] = (4, 5),
    age: str = "AGEYRS",
    group_starts: Sequence[int] = (18, 25, 35, 45, 55, 65),
    standard_year: int = 2000,
    province: str = "_PROV",
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Weighted percentage of ``hit_codes`` by province and year, as found and
    adjusted to one age structure: ``province, YEAR, n, pct, adjusted_pct``.

    The adjusted figure weighs each age group's own percentage by the group's
    share of all provinces' weight in ``standard_year``.  It is NULL where a
    group with such a share has no answers.  Ages below the first group's
    start are unknown, and rows without an age or a valid answer don't count.
    """
    x, years = F.col(variable), F.nanvl(F.col(age), F.lit(None))
    group = F.coalesce(*(F.when(years >= start, i) for i, start in reversed(list(enumerate(group_starts)))))
    aged = stacked(waves, [variable, age, province], first_dual_year).withColumn("age_group", group).where("age_group IS NOT NULL")
    standard = aged.where(F.col("YEAR") == standard_year).groupBy("age_group").agg(F.sum("w").alias("standard"))
    everyone = Window.partitionBy(F.lit(1))
    shares = standard.select(
        "age_group", (F.col("standard") / F.sum("standard").over(everyone)).alias("share"), F.count("*").over(everyone).alias("needed")
    )
    hit = F.when(x.isin([float(c) for c in hit_codes]), F.col("w")).otherwise(0.0)
    groups = (
        aged.where(x.isin([float(c) for c in valid_codes]))
        .groupBy(F.col(province).cast("int").alias("province"), "YEAR", "age_group")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(hit).alias("hits"))
    )
    complete = F.count("share") == F.max("needed")
    return (
        groups.join(F.broadcast(shares), "age_group", "left")
        .groupBy("province", "YEAR")
        .agg(
            F.sum("n").alias("n"),
            (100.0 * F.sum("hits") / F.sum("w")).alias("pct"),
            F.when(complete, F.sum(100.0 * F.col("share") * F.col("hits") / F.col("w"))).alias("adjusted_pct"),
        )
        .orderBy("province", "YEAR")
    )


def weight_quantiles(
    waves: Mapping[str, DataFrame], first_dual_year: int = DUAL_FRAME_FIRST_YEAR, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of the era weight per year:
    ``YEAR, q1, median, q3``.  Each value is a weight of that year whose rank
    is within ``1/accuracy`` of the row count from the exact rank."""
    q = F.percentile_approx("w", [0.25, 0.5, 0.75], accuracy)
    return (
        stacked(waves, [], first_dual_year)
        .groupBy("YEAR")
        .agg(q.alias("q"))
        .select("YEAR", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
        .orderBy("YEAR")
    )


def weighted_prevalence_by_state(
    survey: Survey,
    variable: str = "HLTHRATE",
    valid_codes: Sequence[int] = (1, 2, 3, 4, 5),
    hit_codes: Sequence[int] = (4, 5),
    province: str = "_PROV",
    first_dual_year: int = DUAL_FRAME_FIRST_YEAR,
) -> DataFrame:
    """Weighted percentage of ``hit_codes`` among valid answers by province
    code and year: ``province, YEAR, state, n, pct`` (not rounded).  Codes,
    not labels, select the rows, so label case and unbound years do not
    matter; ``state`` is the province's label in that year (NULL possible).
    """
    columns = ["YEAR", province, variable, DUAL_WEIGHT, LANDLINE_WEIGHT]
    rows = labelled_rows(survey, columns, conform=False)
    x = F.col(variable)
    w = F.when(F.col("YEAR") >= first_dual_year, F.col(DUAL_WEIGHT)).otherwise(F.col(LANDLINE_WEIGHT))
    kept = rows.where(x.isin([float(c) for c in valid_codes]))
    hit = x.isin([float(c) for c in hit_codes])
    names = (
        survey.bindings.where(F.col("var") == province)
        .join(survey.labelling_codebook, ["year", "format"])
        .select(F.col("year").alias("YEAR"), F.col("value").alias("code"), F.col("label").alias("state"))
    )
    return (
        kept.groupBy(F.col(province).cast("int").alias("province"), "YEAR")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.lit(100.0) * F.sum(F.when(hit, w).otherwise(F.lit(0.0))) / F.sum(w)).alias("pct"),
        )
        .withColumn("code", F.col("province").cast("string"))
        .join(names, ["YEAR", "code"], "left")
        .select("province", "YEAR", "state", "n", "pct")
        .orderBy("YEAR", "province")
    )


# Reference SQL (DuckDB, over the input tables as views) stating what the
# raw-table estimates return; tests compare the Spark jobs with them.
_STACKED_SQL = """
    SELECT file_year AS YEAR, HLTHRATE, WTKG, _PROV, _STSTR, _PSU, _LANDWT AS w FROM early_waves
    UNION ALL
    SELECT file_year, HLTHRATE, WTKG, _PROV, _STSTR, _PSU, _LANDWT FROM mid_waves
    UNION ALL
    SELECT file_year, HLTHRATE, WTKG, _PROV, _STSTR, _PSU, _DUALWT FROM dual_waves
"""

RESPONDENTS_BY_YEAR_SQL = f"""
SELECT CAST(YEAR AS SMALLINT) AS YEAR, CAST(count(*) AS BIGINT) AS n
FROM ({_STACKED_SQL}) GROUP BY 1 ORDER BY 1
"""

WEIGHTED_ESTIMATES_SQL = f"""
WITH r AS (
    SELECT YEAR, CAST(HLTHRATE AS INTEGER) AS code, w FROM ({_STACKED_SQL})
    WHERE HLTHRATE IN (1, 2, 3, 4, 5) AND NOT isnan(HLTHRATE)
), g AS (
    SELECT YEAR, code, count(*) AS n, sum(w) AS weighted_total FROM r GROUP BY 1, 2
)
SELECT CAST(YEAR AS SMALLINT) AS YEAR, code, CAST(n AS BIGINT) AS n, weighted_total,
       weighted_total / sum(weighted_total) OVER (PARTITION BY YEAR) AS share
FROM g ORDER BY 1, 2
"""

WEIGHTED_MEAN_BY_YEAR_SQL = f"""
SELECT CAST(YEAR AS SMALLINT) AS YEAR, CAST(count(*) AS BIGINT) AS n, sum(w * WTKG) / sum(w) AS mean
FROM ({_STACKED_SQL})
WHERE WTKG IS NOT NULL AND NOT isnan(WTKG) AND WTKG < 7777
GROUP BY 1 ORDER BY 1
"""

WEIGHTED_POPULATION_BY_STATE_SQL = f"""
SELECT CAST(_PROV AS INTEGER) AS province, CAST(YEAR AS SMALLINT) AS YEAR,
       CAST(count(*) AS BIGINT) AS n, sum(w) AS weighted_total
FROM ({_STACKED_SQL}) GROUP BY 1, 2 ORDER BY 2, 1
"""

DESIGN_SUMMARY_SQL = f"""
SELECT CAST(YEAR AS SMALLINT) AS YEAR, CAST(trunc(_STSTR) AS BIGINT) AS stratum,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT _PSU) AS BIGINT) AS psus, sum(w) AS weight_total
FROM ({_STACKED_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""


def weighted_frequency_by_year(
    survey: Survey, variable: str = "HLTHRATE", first_dual_year: int = DUAL_FRAME_FIRST_YEAR
) -> DataFrame:
    """Weighted share of each label of ``variable`` per year:
    ``YEAR, label, n, weighted_total, share``.  Every row counts (NULL label
    is its own group), weighted by its era's final weight as delivered;
    shares of a year sum to 1."""
    lbl = variable + LABEL_SUFFIX
    rows = labelled_rows(survey, ["YEAR", lbl, DUAL_WEIGHT, LANDLINE_WEIGHT], conform=False)
    w = F.when(F.col("YEAR") >= first_dual_year, F.col(DUAL_WEIGHT)).otherwise(F.col(LANDLINE_WEIGHT))
    g = rows.groupBy("YEAR", F.col(lbl).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("weighted_total")
    )
    year_total = F.sum("weighted_total").over(Window.partitionBy("YEAR"))
    return g.select(
        "YEAR", "label", "n", "weighted_total", (F.col("weighted_total") / year_total).alias("share")
    ).orderBy("YEAR", F.col("label").asc_nulls_last())
