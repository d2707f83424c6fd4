"""The wave store: labelled rows by year, lookup tables, and a log of both.

Layout under a store root::

    waves/<version>/year_part=<year>/   rows written by one job, zstd Parquet
    <name>/<version>/                   one copy of a lookup table
    state/<version>/                    log entries of one write

A write is visible only through the log, which is appended to after the write
has committed.  A run stopped half-way therefore leaves nothing behind that a
reader would see.  A full write of a year supersedes everything logged for it
before; a batch is added to what the year holds.  A batch that is written again
after a stop counts once, by its latest copy.  No file is ever changed or
removed; ``superseded`` lists the folders that nothing reads any more.

Store roots live on the cluster's shared file system.  ``work_root`` takes
the folder the session names in ``spark.checkpoint.dir``; only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAVES = "waves"
STATE = "state"

#: Files that a task writing a folder per year keeps open at once.
OPEN_FILES = 32
OPEN_FILES_LIMIT = "spark.sql.maxConcurrentOutputFileWriters"

STATE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.ShortType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("version", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh temporary folder, which
    is then also set as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="wavelore-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small derived table in the session's checkpoint folder
    and continue from it, so later plans neither recompute nor re-analyse
    its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Write a small derived table to the work folder and continue from there.
    Unlike after a checkpoint, Spark then knows the table's size and can decide
    by it whether to broadcast."""
    spark = df.sparkSession
    path = write_parquet(df, versioned(work_root(spark), "derived"))
    return spark.read.schema(df.schema).parquet(path)


def new_store(spark: SparkSession, name: str = "store") -> str:
    """A fresh, empty store folder under the session's work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_version() -> str:
    """A fresh version name; names sort by creation time."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versioned(root: str, name: str) -> str:
    """A fresh folder for one write of output ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}/{new_version()}"


def write_parquet(df: DataFrame, path: str, partition: str | None = None) -> str:
    """Write zstd Parquet into a folder that must not exist yet."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return path


@contextmanager
def years_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this block tasks write the files of several years side by side, so
    wide rows need neither a shuffle nor a sort by year first; a task sorts only
    what is left once it has ``OPEN_FILES`` files open.  A limit that the session
    names itself is kept."""
    if spark.conf.get(OPEN_FILES_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_LIMIT, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_LIMIT)


def current_paths(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """The folders (or files) holding each stored year: its last full write and
    the batches added since."""
    batch, at = F.col("batch"), F.col("written_at")
    year, writes = Window.partitionBy("year"), Window.partitionBy("year", "batch")
    current = (
        state_log(spark, root)
        .where((F.col("output") == WAVES) & F.col("version").isNotNull())
        .select(
            "year",
            "version",
            batch,
            at,
            F.max(F.when(batch.isNull(), at)).over(year).alias("full"),
            # a repeated batch keeps the place of its first copy and the rows of its last
            F.min(at).over(writes).alias("first"),
            F.max(at).over(writes).alias("last"),
        )
        .where((at == F.col("last")) & (batch.isNull() | F.col("full").isNull() | (F.col("first") > F.col("full"))))
    )
    paths: dict[int, list[str]] = {}
    for r in current.select("year", "version").distinct().orderBy("year", "version").collect():
        paths.setdefault(int(r["year"]), []).append(r["version"])
    return paths


def read_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """One stored year with its own schema."""
    paths = current_paths(spark, root)
    if int(year) not in paths:
        raise FileNotFoundError(f"year {year} is not stored under {root}")
    return read_parts(spark, paths[int(year)])


_SCHEMAS: dict[tuple[str, ...], T.StructType] = {}


def read_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Folders of one year read together; batches may hold further columns.
    Stored folders never change, so their footers are read once."""
    key = tuple(paths)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(*paths)


def read_written(spark: SparkSession, paths: str, schema: T.StructType | str) -> DataFrame:
    """What jobs wrote below a path pattern; no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(paths)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def state_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of a store (empty when nothing was recorded)."""
    return read_written(spark, f"{root.rstrip('/')}/{STATE}/*", STATE_SCHEMA)


def _log(entries: DataFrame, root: str) -> None:
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA.fields]
    write_parquet(entries.select(*columns).coalesce(1), versioned(root, STATE))


def record_years(spark: SparkSession, root: str, folder: str, partition: str, batch: str | None = None) -> None:
    """Log every file of a freshly written folder holding one subfolder per
    year (``<partition>=<year>``), in one job.  Each subfolder supersedes its
    year's earlier rows, or is added to them as ``batch``."""
    files = read_written_files(spark, folder)
    year = F.regexp_extract("path", f"{partition}=(-?[0-9]+)", 1)
    entries = files.where(year != "").select(
        year.alias("year"),
        "path",
        F.col("length").alias("file_bytes"),
        F.lit(True).alias("complete"),
        F.current_timestamp().alias("written_at"),
        F.concat(F.lit(f"{folder}/{partition}="), year).alias("version"),
        F.lit(WAVES).alias("output"),
        F.lit(batch).alias("batch"),
    )
    _log(entries, root)


def read_written_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files below a folder: ``path, length`` (contents are not read)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    return files.load(folder).select("path", "length")


def adopt_files(spark: SparkSession, root: str, earlier: DataFrame) -> None:
    """Take the complete years of an ``earlier`` file list (``year, path,
    file_bytes, complete, written_at``) into the log, unless it has them.

    A year whose files can't be reached from here counts as complete, but the
    store does not try to read it."""
    known = state_log(spark, root).where(F.col("output") == WAVES).select("year").distinct()
    years = complete_years(earlier).join(known, "year", "left_anti")
    files = earlier.join(years, "year", "left_semi").dropDuplicates(["year", "path"])
    first = files.groupBy("year").agg(F.min("path").alias("path")).collect()
    found = [int(r["year"]) for r in first if is_readable(spark, r["path"])]
    version = F.when(F.col("year").isin(found), F.col("path"))
    added = {"version": version, "output": F.lit(WAVES), "batch": F.lit(None), "written_at": F.current_timestamp()}
    _log(files.withColumns(added), root)


def is_readable(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet file exists where a path says."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def batch_years(spark: SparkSession, root: str, name: str) -> set[int]:
    """Years that hold rows of batches named ``<name>/<number>``."""
    log = state_log(spark, root).where(F.col("batch").startswith(f"{name}/"))
    return {int(r["year"]) for r in log.select("year").distinct().collect()}


def write_table(df: DataFrame, root: str, name: str, partition: str | None = None) -> str:
    """Write a new copy of the table ``name`` and make it the current one."""
    path = write_parquet(df, versioned(root, name), partition)
    entry = df.sparkSession.range(1).select(
        F.lit(None).alias("year"),
        F.lit(path).alias("path"),
        F.lit(None).alias("file_bytes"),
        F.lit(True).alias("complete"),
        F.current_timestamp().alias("written_at"),
        F.lit(path).alias("version"),
        F.lit(name).alias("output"),
        F.lit(None).alias("batch"),
    )
    _log(entry, root)
    return path


def read_stored_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current copy of the table ``name``, or None when there is none."""
    log = state_log(spark, root).where(F.col("output") == name)
    path = log.agg(F.max_by("version", "written_at")).first()[0]
    return None if path is None else spark.read.parquet(path)


def superseded(spark: SparkSession, root: str) -> DataFrame:
    """Folders that no reader of the store uses any more: ``output, version,
    file_bytes``; a clean-up job may delete them once running queries are done."""
    log = state_log(spark, root)
    tables = log.where(F.col("output") != WAVES).groupBy("output").agg(F.max_by("version", "written_at").alias("version"))
    used = [p for paths in current_paths(spark, root).values() for p in paths]
    used += [r["version"] for r in tables.collect()]
    current = spark.createDataFrame([(p,) for p in used], "version string")
    return log.where("version IS NOT NULL").join(current, "version", "left_anti").groupBy("output", "version").agg(F.sum("file_bytes").alias("file_bytes"))


def complete_years(state: DataFrame) -> DataFrame:
    """Years of a file list (``year, complete`` per stored file) that hold at
    least one file and only complete files: ``year``."""
    return (
        state.groupBy(F.col("year").cast("smallint").alias("year"))
        .agg(F.bool_and("complete").alias("_all"))
        .where(F.col("_all"))
        .select("year")
    )


def completed(spark: SparkSession, root: str) -> DataFrame:
    """Years a store holds by a full write: ``year``."""
    log = state_log(spark, root).where((F.col("output") == WAVES) & F.col("batch").isNull())
    return log.select("year").distinct()
