"""Variable dictionaries: descriptions, sections and availability per year.

Descriptions come from layout pages where a year has one, and from the data
files' own headers otherwise (or to fill gaps).  Nothing here reads
respondent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelore.functions.text import strip_ws
from wavelore.sources.manifest import manifest_years


def xport_variables(file_variables: DataFrame) -> DataFrame:
    """Descriptions from the data-file headers: ``year, var, ordinal, label``
    with upper-cased names; blank descriptions dropped, others kept as
    stored.  Where a name repeats in a year, the later variable wins."""
    rows = file_variables.where(strip_ws(F.col("label")) != "").select(
        F.col("year").cast("smallint").alias("year"),
        F.upper("var").alias("var"),
        F.col("ordinal").cast("int").alias("ordinal"),
        "label",
    )
    return rows.groupBy("year", "var").agg(
        F.max("ordinal").alias("ordinal"), F.max_by("label", "ordinal").alias("label")
    )


def backfill_variable_labels(layout: DataFrame, headers: DataFrame) -> DataFrame:
    """Layout rows with missing descriptions filled from the headers of the
    same year and variable; present descriptions are kept and no variable
    is added."""
    h = headers.select("year", "var", F.col("label").alias("_header"))
    return layout.join(h, ["year", "var"], "left").select(
        "year", "ordinal", "var", "start", "length",
        F.coalesce(F.col("label"), F.col("_header")).alias("label"),
        "section",
    )


def variable_labels(manifest: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per (var, year) of manifest years: ``var, year, label,
    section``; the repeat with the highest ordinal wins."""
    rows = layout.join(manifest_years(manifest), "year", "left_semi")
    return rows.groupBy("var", "year").agg(
        F.max_by(F.struct("label", "section"), "ordinal").alias("_v")
    ).select("var", "year", "_v.label", "_v.section")


def variable_labels_with_headers(labels: DataFrame, headers: DataFrame) -> DataFrame:
    """Descriptions for every year: the layout's where present, the data-file
    header's otherwise (years without a layout page included)."""
    h = headers.select("var", "year", F.col("label").alias("_header"))
    return labels.join(h, ["var", "year"], "full").select(
        "var", "year", F.coalesce("label", "_header").alias("label"), "section"
    )


def describe_variable(labels: DataFrame, name: str = "HLTHRATE") -> DataFrame:
    """A variable's description and section in each year documenting it."""
    return labels.where(F.col("var") == name).select("var", "year", "label", "section").orderBy("year")


def search_variables(labels: DataFrame, term: str = "diabet") -> DataFrame:
    """Distinct ``var, label`` whose description contains ``term``, ignoring
    case; the term is plain text, not a pattern."""
    return (
        labels.where(F.lower(F.col("label")).contains(term.lower()))
        .select("var", "label")
        .distinct()
        .orderBy("var", "label")
    )


def variable_availability(file_variables: DataFrame) -> DataFrame:
    """The years in which each variable appears in the data files:
    ``var, years`` (ascending)."""
    return (
        file_variables.groupBy(F.upper("var").alias("var"))
        .agg(F.sort_array(F.collect_set(F.col("year").cast("smallint"))).alias("years"))
        .orderBy("var")
    )


def _previous_years(file_variables: DataFrame) -> DataFrame:
    """Each year but the first with the nearest earlier one: ``year, previous``."""
    years = file_variables.select(F.col("year").cast("smallint").alias("year")).distinct()
    return years.select("year", F.lag("year").over(Window.orderBy("year")).alias("previous")).where("previous IS NOT NULL")


def schema_drift(file_variables: DataFrame) -> DataFrame:
    """Variables added and dropped from each year's file to the previous
    year's: ``year, var, change``."""
    present = file_variables.select(F.col("year").cast("smallint").alias("year"), F.upper("var").alias("var")).distinct()
    prev = _previous_years(file_variables).withColumnRenamed("previous", "prev_year")
    now = present.join(prev, "year")
    before = prev.join(present.withColumnRenamed("year", "prev_year"), "prev_year")
    added = now.join(before.select("year", "var"), ["year", "var"], "left_anti").select(
        "year", "var", F.lit("added").alias("change")
    )
    dropped = before.join(now.select("year", "var"), ["year", "var"], "left_anti").select(
        "year", "var", F.lit("dropped").alias("change")
    )
    return added.unionByName(dropped).orderBy("year", "change", "var")


def rename_candidates(file_variables: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Variables that were probably renamed from one year's file to the next:
    ``year, old_var, new_var, similarity``.

    Pairs one variable that only the earlier year has with one that only the
    later year has.  ``similarity`` is the share of words that both
    descriptions hold among those that either holds, at least ``threshold``
    (above 0).  Case, punctuation and word order don't matter.

    Two descriptions that similar share one of their rarest words, so variables
    are brought together by those alone, not each with every other.
    """
    words = F.explode_outer(F.regexp_extract_all(F.lower("label"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    described = (
        file_variables.select(F.col("year").cast("smallint").alias("year"), F.upper("var").alias("var"), words.alias("word"))
        .where("word IS NOT NULL")
        .distinct()
    )
    rarity = described.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = (
        described.join(rarity, "word")
        .groupBy("year", "var")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("uses", "word"))), lambda w: w["word"]).alias("words"))
        .withColumn("rarest", F.slice("words", 1, F.size("words") - F.ceil(F.size("words") * threshold).cast("int") + 1))
    )
    changes = schema_drift(file_variables)
    before = changes.select("year").distinct().join(_previous_years(file_variables), "year")
    added = changes.where("change = 'added'").join(ranked, ["year", "var"])
    dropped = changes.where("change = 'dropped'").join(before, "year").join(ranked.withColumnRenamed("year", "previous"), ["previous", "var"])
    side = lambda rows, name: rows.select("year", F.col("var").alias(f"{name}_var"), F.col("words").alias(f"{name}_words"), F.explode("rarest").alias("word"))
    shared = F.size(F.array_intersect("old_words", "new_words"))
    return (
        side(dropped, "old")
        .join(side(added, "new"), ["year", "word"])
        .select("year", "old_var", "new_var", (shared / F.size(F.array_union("old_words", "new_words"))).alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .distinct()
        .orderBy("year", "old_var", "new_var")
    )


# Reference SQL (DuckDB, over the input tables as views).
XPORT_VARIABLES_SQL = """
SELECT CAST(year AS SMALLINT) AS year, upper(var) AS var, CAST(max(ordinal) AS INTEGER) AS ordinal,
       arg_max(label, ordinal) AS label
FROM file_variables WHERE trim(label, ' \t\n\r') <> ''
GROUP BY 1, 2 ORDER BY 1, 2
"""

VARIABLE_AVAILABILITY_SQL = """
SELECT upper(var) AS var, list_sort(list(DISTINCT CAST(year AS SMALLINT))) AS years
FROM file_variables GROUP BY 1 ORDER BY 1
"""

SCHEMA_DRIFT_SQL = """
WITH p AS (SELECT DISTINCT CAST(year AS SMALLINT) AS year, upper(var) AS var FROM file_variables),
ys AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev FROM (SELECT DISTINCT year FROM p))
SELECT ys.year, p.var, 'added' AS change FROM ys JOIN p ON p.year = ys.year
WHERE ys.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p q WHERE q.year = ys.prev AND q.var = p.var)
UNION ALL
SELECT ys.year, p.var, 'dropped' FROM ys JOIN p ON p.year = ys.prev
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.year = ys.year AND q.var = p.var)
ORDER BY 1, 3, 2
"""
