"""Published ZIP archives and the member each job uses.

Data archives hold the yearly transport file next to readme files; format
archives hold the main PROC FORMAT program next to helper programs.  The
choice of member follows fixed rules and depends on member order, which is
the order the members were listed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.sources.documents import decode_document
from wavelore.sources.tables import with_row_order

DATA_ARCHIVE = "xpt_zip"
FORMAT_ARCHIVE = "format_zip"


def archive_extract(members: DataFrame) -> DataFrame:
    """The member to use from each archive: ``archive, year, kind, member``.

    * data archives: the first member whose name, blanks removed, ends in
      ``.XPT`` (any case);
    * format archives: among members ending in ``.sas`` (any case), the first
      whose name contains ``format`` and a digit (any case), else the first.

    The member name is returned exactly as stored.  An archive without a
    qualifying member fails the job with its name in the message.
    """
    ordered = with_row_order(members)
    name = F.col("member")
    is_xpt = F.upper(F.trim(name)).endswith(".XPT")
    is_sas = F.lower(name).endswith(".sas")
    is_main = is_sas & name.rlike(r"(?i)format\d")
    picked = ordered.groupBy("archive", F.col("year").cast("smallint").alias("year"), "kind").agg(
        F.min_by(name, F.when(is_xpt, F.col("row_order"))).alias("xpt"),
        F.min_by(name, F.when(is_main, F.col("row_order"))).alias("main_sas"),
        F.min_by(name, F.when(is_sas, F.col("row_order"))).alias("any_sas"),
    )
    chosen = F.when(F.col("kind") == DATA_ARCHIVE, F.col("xpt")).otherwise(
        F.coalesce("main_sas", "any_sas")
    )
    return picked.select(
        "archive",
        "year",
        "kind",
        F.when(chosen.isNotNull(), chosen)
        .otherwise(F.raise_error(F.concat(F.lit("no usable member in archive "), F.col("archive"))))
        .alias("member"),
    )


def format_archive_documents(members: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """The chosen program of every format archive as a decoded document:
    ``year, kind, archive, path, text`` with ``kind = 'format_zip'``.

    ``archives`` optionally restricts to ``(year, archive)`` pairs, such as
    those a manifest names.
    """
    fmt = members.where(F.col("kind") == FORMAT_ARCHIVE)
    chosen = archive_extract(fmt)
    if archives is not None:
        chosen = chosen.join(archives.select("year", "archive").distinct(), ["year", "archive"], "left_semi")
    content = fmt.select(
        "archive", "member", "content"
    ).dropDuplicates(["archive", "member"])
    return chosen.join(content, ["archive", "member"]).select(
        "year",
        F.lit(FORMAT_ARCHIVE).alias("kind"),
        "archive",
        F.concat_ws("!", "archive", "member").alias("path"),
        decode_document(F.col("content"), F.lit("format_sas")).alias("text"),
    )
