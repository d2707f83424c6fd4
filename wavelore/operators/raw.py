"""Delivered respondent rows as they arrived.

These jobs read the wave tables without labelling: one year's file with
exactly its own variables, and the code keys that labelling would look up.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelore.functions.codes import code_key
from wavelore.sources.tables import YEAR_COLUMN
from wavelore.survey import Survey


def wave_scan_raw(survey: Survey, year: int) -> DataFrame:
    """One year's delivered rows: the variables its file lists, in file
    order, upper-cased names, values untouched (NaN kept), no YEAR column.

    Reads only the tables holding the year, filtered on the year (the filter
    reaches the Parquet scan).  A variable that only some of them hold as text
    is text.
    """
    variables = survey.year_variables.get(int(year), [])
    tables = survey.year_tables.get(int(year), ())
    if not tables:
        schema = T.StructType([T.StructField(v.name, T.DoubleType()) for v in variables])
        return survey.spark.createDataFrame([], schema)
    parts = []
    for table in tables:
        df = survey.tables.waves[table]
        have = {c.upper(): c for c in df.columns}
        parts.append(
            df.where(F.col(YEAR_COLUMN) == int(year)).select(
                *[
                    (F.col(have[v.name]) if v.name in have else F.lit(None))
                    .cast("string" if v.is_text else "double")
                    .alias(v.name)
                    for v in variables
                ]
            )
        )
    return reduce(DataFrame.union, parts)


def code_keys(
    waves: Mapping[str, DataFrame], columns: tuple[str, ...] = ("HLTHRATE", "CTYCODE")
) -> DataFrame:
    """Code keys of coded cells over all tables: ``file_year, CASEID`` and one
    ``<var>_key`` per column (lower-case name); text cells are read as
    numbers first, a table without the column gives ``BLANK``."""
    parts = []
    for df in waves.values():
        types = {f.name: isinstance(f.dataType, T.StringType) for f in df.schema.fields}
        exprs = [F.col(YEAR_COLUMN).cast("smallint").alias(YEAR_COLUMN), F.col("CASEID").cast("double").alias("CASEID")]
        for c in columns:
            key = code_key(c, types[c]) if c in types else F.lit("BLANK")
            exprs.append(key.alias(f"{c.lower()}_key"))
        parts.append(df.select(*exprs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
