"""Binding variables to codebook formats.

A variable is bound to the format of the same name in the same year; a
variable whose name starts with ``_`` falls back to ``S`` plus the rest of
its name (``_PROV`` to ``SPROV``).  Anything else stays unbound and gets no
label column.  Overrides bind a variable whose format has another name.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Override(NamedTuple):
    """Binds ``var`` to ``format`` in one year, or in every year without an override of its own."""

    var: str
    format: str
    year: int | None = None


def file_variable_names(file_variables: DataFrame) -> DataFrame:
    """Variables per year with upper-cased names:
    ``year, ordinal, var, label``; one row per (year, ordinal)."""
    return file_variables.select(
        F.col("year").cast("smallint").alias("year"),
        F.col("ordinal").cast("int").alias("ordinal"),
        F.upper("var").alias("var"),
        "label",
    ).dropDuplicates(["year", "ordinal"])


def resolve_formats(file_variables: DataFrame, codebook: DataFrame, overrides: Iterable[Override] = ()) -> DataFrame:
    """``year, var, format`` for every variable of every year; ``format`` is
    NULL for unbound variables.

    An override beats matching by name in the years whose codebook has its
    format."""
    variables = file_variable_names(file_variables).select("year", "var").distinct()
    formats = codebook.select("year", "format").distinct()
    same = formats.select("year", F.col("format").alias("var"), F.col("format").alias("same"))
    prefixed = formats.where(F.col("format").startswith("S")).select(
        "year",
        F.concat(F.lit("_"), F.substring("format", 2, 1 << 20)).alias("var"),
        F.col("format").alias("prefixed"),
    )
    bound = (
        variables.join(same, ["year", "var"], "left")
        .join(prefixed, ["year", "var"], "left")
        .select("year", "var", F.coalesce("same", "prefixed").alias("format"))
    )
    overrides = list(overrides)
    if not overrides:
        return bound
    wanted = file_variables.sparkSession.createDataFrame(overrides, "var string, format string, only smallint")
    chosen = (
        formats.join(F.broadcast(wanted), "format")
        .where("only IS NULL OR only = year")
        .groupBy("year", "var")
        .agg(F.min_by("format", F.struct(F.col("only").isNull(), "format")).alias("chosen"))
    )
    return bound.join(chosen, ["year", "var"], "left").select("year", "var", F.coalesce("chosen", "format").alias("format"))


def binding_gaps(bindings: DataFrame) -> DataFrame:
    """``var, year`` where a variable is present but unbound while it is bound
    in at least one other year."""
    ever = bindings.where(F.col("format").isNotNull()).select("var").distinct()
    return (
        bindings.where(F.col("format").isNull())
        .join(ever, "var", "left_semi")
        .select("var", "year")
    )
