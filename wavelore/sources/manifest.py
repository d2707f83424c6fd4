"""The publisher's manifest: which artifacts exist for which year.

One manifest row names one artifact of one year (``kind``), with its path on
the publisher's site; only the last path segment, the file name, is used to
locate the landed copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.text import last_path_segment

# Kinds that carry value labels, best first: a year labels its codes from the
# first of these it has.
LABEL_SOURCE_KINDS: tuple[str, ...] = ("format_zip", "format_sas", "sasout_sas")
DATA_ARCHIVE = "xpt_zip"


def manifest_years(manifest: DataFrame) -> DataFrame:
    """Distinct manifest years as ``year smallint``."""
    return manifest.select(F.col("year").cast("smallint").alias("year")).distinct()


def select_years(manifest: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """The years a run processes: manifest years, optionally restricted to a
    requested list (requested years missing from the manifest are skipped),
    newest first."""
    out = manifest_years(manifest)
    if years is not None:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    return out.orderBy(F.col("year").desc())


def label_source_per_year(manifest: DataFrame) -> DataFrame:
    """Each year's single value-label source: ``year, kind, file``.

    ``format_zip`` beats ``format_sas``, which beats ``sasout_sas``; ``file``
    is the last path segment of that manifest row, case kept.
    """
    rank = F.array_position(F.array(*[F.lit(k) for k in LABEL_SOURCE_KINDS]), F.col("kind"))
    candidates = (
        manifest.where(F.col("kind").isin(list(LABEL_SOURCE_KINDS)))
        .select(
            F.col("year").cast("smallint").alias("year"),
            F.col("kind"),
            last_path_segment(F.col("url_path")).alias("file"),
            rank.alias("rank"),
        )
    )
    best = candidates.groupBy("year").agg(
        F.min_by(F.struct("kind", "file"), F.struct("rank", "file")).alias("pick")
    )
    return best.select("year", "pick.kind", "pick.file")


def expected_records(manifest: DataFrame) -> DataFrame:
    """Published respondent count per year from the data-archive rows:
    ``year, expected`` (NULL where the publisher gives none)."""
    return (
        manifest.where(F.col("kind") == DATA_ARCHIVE)
        .groupBy(F.col("year").cast("smallint").alias("year"))
        .agg(F.max("records").cast("bigint").alias("expected"))
    )


# Reference SQL (DuckDB, over the input tables as views).
SELECT_YEARS_SQL = "SELECT DISTINCT CAST(year AS SMALLINT) AS year FROM wave_manifest ORDER BY 1 DESC"

LABEL_SOURCE_PER_YEAR_SQL = """
SELECT CAST(year AS SMALLINT) AS year,
       arg_min(kind, CASE kind WHEN 'format_zip' THEN 1 WHEN 'format_sas' THEN 2 ELSE 3 END) AS kind,
       arg_min(regexp_extract(url_path, '[^/]*$'),
               CASE kind WHEN 'format_zip' THEN 1 WHEN 'format_sas' THEN 2 ELSE 3 END) AS file
FROM wave_manifest WHERE kind IN ('format_zip', 'format_sas', 'sasout_sas')
GROUP BY 1 ORDER BY 1
"""

AVAILABLE_YEARS_SQL = """
SELECT DISTINCT CAST(m.year AS SMALLINT) AS year FROM wave_manifest m
WHERE m.year IN (SELECT year FROM stored_waves GROUP BY year HAVING bool_and(complete))
ORDER BY 1 DESC
"""
