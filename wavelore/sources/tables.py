"""Reading the survey's input tables.

A survey folder holds one Parquet dataset per table.  The respondent rows may
be spread over several tables (one per collection era); each carries a
``file_year`` column naming the yearly file a row came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

MANIFEST = "wave_manifest"
DOCUMENTS = "codebook_docs"
ARCHIVES = "archive_members"
FILE_VARIABLES = "file_variables"
STORED = "stored_waves"
DATA_ARCHIVES = "data_archives"
WAVE_TABLES: tuple[str, ...] = ("early_waves", "mid_waves", "dual_waves")

YEAR_COLUMN = "file_year"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a survey folder."""
    return spark.read.parquet(table_path(folder, name))


def with_row_order(df: DataFrame, name: str = "row_order") -> DataFrame:
    """Attach the delivered position of each row (file, then row in file).

    Needed where a rule depends on the order rows were delivered in, such as
    "the first member of an archive".  File tables use the file path and the
    Parquet row index, so the order does not depend on how the scan is split
    into tasks; other frames fall back to their partition order.
    """
    try:
        return df.withColumn(
            name,
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    except AnalysisException:
        return df.withColumn(
            name, F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))
        )
