"""Weights that let samples of different origin be analysed together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.stats import DUAL_FRAME_FIRST_YEAR, DUAL_WEIGHT
from wavelore.operators.harmonized import code_of
from wavelore.operators.weighted import stacked
from wavelore.sources.tables import YEAR_COLUMN
from wavelore.workers import send_by_value

send_by_value(__name__)

#: What each pooled column is called in the main sample or in the boost sample.
POOLED: Mapping[str, Sequence[str]] = {
    "province": ("_PROV",),
    "health": ("HLTHRATE",),
    "age": ("AGEYRS",),
    "sex": ("GENDERV",),
    "smoked": ("SMOKED",),
    "diabetes": ("DIABSTAT3", "DIABSTAT"),
}

#: Totals that weights are fitted to, one variable after the other.
MARGINS = ("_PROV", "GENDERV", "_AGECAT")


def pooled_survey(main: DataFrame, boost: DataFrame, concepts: Mapping[str, Sequence[str]] = POOLED, weight: str = DUAL_WEIGHT) -> DataFrame:
    """One row per respondent of either sample: ``YEAR, CASEID, source``, a code
    per concept and ``weight``; rows with equal ``CASEID`` are copies.

    Within a province and year each sample stands for its share of the
    respondents, and together they keep the main sample's total weight.  Where
    only one sample was drawn, its weights stay as delivered.
    """

    def people(rows: DataFrame, source: str) -> DataFrame:
        known = {c: [v for v in names if v in rows.columns] for c, names in concepts.items()}
        codes = [(code_of(names) if names else F.lit(None).cast("int")).alias(c) for c, names in known.items()]
        return rows.select(
            F.col(YEAR_COLUMN).cast("smallint").alias("YEAR"), F.col("CASEID").cast("bigint").alias("CASEID"), F.lit(source).alias("source"), *codes, F.col(weight).alias("weight")
        )

    everyone = people(main, "main").unionByName(people(boost, "boost")).dropDuplicates(["CASEID"])
    of = lambda source, value: F.sum(F.when(F.col("source") == source, value).otherwise(0))
    totals = everyone.groupBy("YEAR", "province").agg(
        (of("boost", 1) / F.count("*")).alias("boosted"), of("main", F.col("weight")).alias("main_total"), of("boost", F.col("weight")).alias("boost_total")
    )
    factor = F.when(F.col("source") == "main", 1 - F.col("boosted")).otherwise(F.try_divide(F.col("boosted") * F.col("main_total"), "boost_total"))
    both = (F.col("boosted") > 0) & (F.col("boosted") < 1)
    return everyone.join(totals, ["YEAR", "province"], "left").select(
        "YEAR", "CASEID", "source", *concepts, (F.col("weight") * F.when(both, factor).otherwise(1.0)).alias("weight")
    )


def fitted_cells(cells: pd.DataFrame, margins: Sequence[str] = MARGINS, rounds: int = 100, tolerance: float = 1e-9) -> pd.DataFrame:
    """Factors for the weights of one year's cells, a cell being one code of each margin.

    ``target`` is the weight that a cell's codes should have in all, ``weight``
    what the respondents at hand have.  Every round meets the targets of one
    margin after the other.  Codes without respondents are left out, and the
    other targets of their margin scaled up to the grand total."""
    total = cells["target"].sum()
    kept = cells[cells["weight"] > 0]
    groups, targets = [], []
    for margin in margins:
        codes, group = np.unique(kept[margin], return_inverse=True)
        wanted = cells.groupby(margin)["target"].sum().reindex(codes).to_numpy()
        groups.append(group)
        targets.append(wanted * total / wanted.sum())
    start = weight = kept["weight"].to_numpy()
    for _ in range(rounds if len(kept) else 0):
        before = weight
        for group, wanted in zip(groups, targets):
            weight = weight * (wanted / np.bincount(group, weight, len(wanted)))[group]
        if (np.abs(weight / before - 1) <= tolerance).all():
            break
    return kept[["YEAR", *margins]].assign(factor=weight / start)


def comparable_weights(
    waves: Mapping[str, DataFrame], phone: str = "PHONETYP", landline: int = 1, margins: Sequence[str] = MARGINS, first_dual_year: int = DUAL_FRAME_FIRST_YEAR
) -> DataFrame:
    """``YEAR, CASEID, weight`` of landline respondents, comparable over the
    change of sampling frame; rows with equal ``CASEID`` are copies.

    From ``first_dual_year`` on, landline respondents alone are weighted so that
    they have the whole sample's totals by province, sex and age group.  The
    fitting works on sums by cell, however many respondents there are.
    """
    codes = [F.coalesce(F.col(m).try_cast("int"), F.lit(-1)).alias(m) for m in margins]
    people = (
        stacked(waves, ["CASEID", phone, *margins], first_dual_year)
        .select("YEAR", F.col("CASEID").cast("bigint").alias("CASEID"), (F.col(phone) == landline).alias("landline"), *codes, F.col("w").alias("weight"))
        .dropDuplicates(["CASEID"])
    )
    dual = people.where(F.col("YEAR") >= first_dual_year)
    cells = dual.groupBy("YEAR", *margins).agg(F.sum("weight").alias("target"), F.sum(F.when(F.col("landline"), F.col("weight")).otherwise(0.0)).alias("weight"))
    margins = tuple(margins)
    schema = f"YEAR smallint, {', '.join(f'`{m}` int' for m in margins)}, factor double"
    factors = cells.groupBy("YEAR").applyInPandas(lambda year: fitted_cells(year, margins), schema)
    reweighted = dual.where("landline").join(factors, ["YEAR", *margins]).select("YEAR", "CASEID", (F.col("weight") * F.col("factor")).alias("weight"))
    return people.where(F.col("YEAR") < first_dual_year).select("YEAR", "CASEID", "weight").unionByName(reweighted)
