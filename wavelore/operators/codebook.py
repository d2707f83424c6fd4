"""The long value codebook: ``year, format, value, label``.

Every year labels its codes from exactly one source, chosen from the manifest
(format archive, else format program, else sasout program).  Sources are
parsed together, each document on its own, so a year's rows never depend on
another year's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.functions.codes import SENTINEL_CODES, is_sentinel
from wavelore.operators.formats import format_labels
from wavelore.operators.sasout import sasout_labels
from wavelore.sources.archives import FORMAT_ARCHIVE, format_archive_documents
from wavelore.sources.documents import artifact_scan, documents_of_kind
from wavelore.sources.manifest import label_source_per_year, manifest_years

CODEBOOK_COLUMNS = ("year", "format", "value", "label")


def parse_codebook_documents(documents: DataFrame) -> DataFrame:
    """Parse decoded documents of any label-source kind.

    Input ``year, kind, path, text``; output
    ``year, source, path, format, value, label`` where ``source`` is the kind.
    Format programs (plain or from archives) go through the PROC FORMAT
    rules, sasout programs through the comment rules with the variable name
    as format name.
    """
    key = ("year", "kind", "path")
    fmt = format_labels(documents.where(F.col("kind") != "sasout_sas"), key=key)
    sas = sasout_labels(documents.where(F.col("kind") == "sasout_sas"), key=key).withColumnRenamed(
        "var", "format"
    )
    both = fmt.unionByName(sas)
    return both.select(
        F.col("year").cast("smallint").alias("year"),
        F.col("kind").alias("source"),
        "path",
        "format",
        "value",
        "label",
    )


def codebook_extract(documents: DataFrame, members: DataFrame) -> DataFrame:
    """All landed programs and chosen format-archive members parsed into one
    codebook: ``year, source, format, value, label``.

    A year with several documents of one kind keeps the rules per document;
    documents of a kind are merged so that the first path wins a clash.
    """
    docs = documents_of_kind(documents, ("format_sas", "sasout_sas")).unionByName(
        format_archive_documents(members).drop("archive")
    )
    parsed = parse_codebook_documents(docs)
    return parsed.groupBy("year", "source", "format", "value").agg(
        F.min_by("label", "path").alias("label")
    )


def year_codebook(manifest: DataFrame, documents: DataFrame, members: DataFrame) -> DataFrame:
    """The codebook each year labels with: ``year, format, value, label``.

    Only the rows of the source the manifest picks for the year; labels,
    range keys, ``OTHER`` and padded keys are kept as parsed.  A source that
    yields nothing gives the year no rows.
    """
    sources = label_source_per_year(manifest)
    programs = artifact_scan(manifest, documents).join(
        sources.select("year", "kind"), ["year", "kind"], "left_semi"
    )
    zipped = sources.where(F.col("kind") == FORMAT_ARCHIVE).select(
        "year", F.col("file").alias("archive")
    )
    archived = format_archive_documents(members, zipped).drop("archive")
    parsed = parse_codebook_documents(programs.unionByName(archived))
    return parsed.groupBy("year", "format", "value").agg(F.min_by("label", "path").alias("label"))


def null_sentinels(
    codebook: DataFrame,
    codes: tuple[str, ...] = SENTINEL_CODES,
    exempt_formats: tuple[str, ...] = (),
) -> DataFrame:
    """Null the label of every sentinel code ("don't know", "refused",
    "missing"), keeping the code itself.  Formats in ``exempt_formats`` keep
    all their labels."""
    drop = is_sentinel(F.col("value"), codes)
    if exempt_formats:
        drop = drop & ~F.col("format").isin(list(exempt_formats))
    return codebook.select(
        "year", "format", "value", F.when(~drop, F.col("label")).alias("label")
    )


def value_labels(manifest: DataFrame, codebook: DataFrame) -> DataFrame:
    """Lookup table of what each code means per year:
    ``var, year, value, label`` where ``var`` is the format name.  Rows of
    years outside the manifest are dropped; everything else is kept as
    parsed."""
    return codebook.join(manifest_years(manifest), "year", "left_semi").select(
        F.col("format").alias("var"), "year", "value", "label"
    )
