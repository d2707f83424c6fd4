"""Landed codebook documents: SAS programs and HTML layout pages.

Documents arrive as bytes.  SAS programs are Latin-1; layout pages are UTF-8
and may hold invalid byte sequences, which become U+FFFD instead of failing
the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelore.functions.text import last_path_segment

SAS_KINDS: tuple[str, ...] = ("format_sas", "sasout_sas")
LAYOUT_KIND = "layout_html"
RAW_PREFIX = "raw"


def decode_document(content: Column, kind: Column) -> Column:
    """Text of a landed document: Latin-1 for SAS programs, UTF-8 with
    replacement characters for anything else."""
    latin1 = F.decode(content, "ISO-8859-1")
    utf8 = F.make_valid_utf8(content.cast("string"))
    return F.when(kind.isin(list(SAS_KINDS)), latin1).otherwise(utf8)


def landed_path(year: Column, url_path: Column, prefix: str = RAW_PREFIX) -> Column:
    """Where a manifest artifact lands: ``<prefix>/<year>/<file name>``."""
    return F.concat_ws("/", F.lit(prefix), year.cast("string"), last_path_segment(url_path))


def artifact_scan(
    manifest: DataFrame,
    documents: DataFrame,
    years: Iterable[int] | None = None,
    prefix: str = RAW_PREFIX,
) -> DataFrame:
    """Landed documents the manifest names, decoded: ``year, kind, path, text``.

    A document is picked when its (year, kind) is in the manifest and its path
    is ``<prefix>/<year>/`` plus the file name of that manifest row.  Years
    outside the manifest, and manifest rows with nothing landed, give nothing.
    """
    wanted = manifest.select(
        F.col("year").cast("smallint").alias("year"),
        "kind",
        landed_path(F.col("year"), F.col("url_path"), prefix).alias("path"),
    )
    if years is not None:
        wanted = wanted.where(F.col("year").isin([int(y) for y in years]))
    wanted = wanted.distinct()
    docs = documents.select(
        F.col("year").cast("smallint").alias("year"), "kind", "path", "content"
    ).dropDuplicates(["path"])
    return docs.join(wanted, ["year", "kind", "path"], "left_semi").select(
        "year", "kind", "path", decode_document(F.col("content"), F.col("kind")).alias("text")
    )


def documents_of_kind(documents: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """All landed documents of the given kinds, decoded:
    ``year, kind, path, text``."""
    return (
        documents.where(F.col("kind").isin(list(kinds)))
        .dropDuplicates(["path"])
        .select(
            F.col("year").cast("smallint").alias("year"),
            "kind",
            "path",
            decode_document(F.col("content"), F.col("kind")).alias("text"),
        )
    )
