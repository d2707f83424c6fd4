"""One record per respondent over all years, with renamed variables joined."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.codes import quoted
from wavelore.operators.labelling import MAP_YEAR, lookup_sql, map_column, survey_code_maps
from wavelore.operators.weighted import stacked
from wavelore.survey import Survey

#: What each harmonised column was called over the years.
CONCEPTS: Mapping[str, Sequence[str]] = {
    "province": ("_PROV",),
    "health": ("HLTHRATE",),
    "diabetes": ("DIABSTAT3", "DIABSTAT2", "DIABSTAT1"),
    "sex": ("GENDERV", "GENDER"),
}


def code_of(variables: Sequence[str]) -> F.Column:
    """The code in whichever of the variables a year has, truncated toward
    zero; NULL for a missing answer."""
    return F.coalesce(*(F.col(v).try_cast("int") for v in variables))


def harmonized_survey(survey: Survey, concepts: Mapping[str, Sequence[str]] = CONCEPTS) -> DataFrame:
    """``YEAR, CASEID``, a code and an upper-case label per concept, and the
    era's ``weight``; rows with equal ``CASEID`` are copies and count once.

    A label is that of the code in its own year's format.  Codes are shuffled
    to find copies, labels are looked up afterwards.
    """
    variables = [v for names in concepts.values() for v in names]
    people = (
        stacked(survey.tables.waves, ["CASEID", *variables])
        .select("YEAR", F.col("CASEID").cast("bigint").alias("CASEID"), *(code_of(v).alias(c) for c, v in concepts.items()), F.col("w").alias("weight"))
        .dropDuplicates(["CASEID"])
    )
    maps = survey_code_maps(survey)
    known = {c: [v for v in names if map_column(v) in maps.columns] for c, names in concepts.items()}
    maps = maps.select(MAP_YEAR, *(map_column(v) for names in known.values() for v in names))
    columns = []
    for concept, names in known.items():
        labels = [lookup_sql(v, f"CAST({quoted(concept)} AS STRING)") for v in names]
        columns += [quoted(concept), f"upper(coalesce({', '.join([*labels, 'CAST(NULL AS STRING)'])})) AS {quoted(concept + '_label')}"]
    return people.join(maps, people["YEAR"] == maps[MAP_YEAR], "left").selectExpr("YEAR", "CASEID", *columns, "weight")
