"""Building and publishing the wave store.

* ``load_years`` labels and stores years, one write job per group of years
  sharing a stored shape (each a single narrow stage: filtered scan,
  broadcast code maps, projection, a folder per year), and logs each year
  as complete only after its write committed.  Independent jobs are
  submitted concurrently so small groups do not leave the cluster idle.
* ``full_build`` rebuilds every manifest year and publishes the lookup
  tables and the catalog.
* ``incremental_load`` loads only years without complete output.
* ``publish_catalog`` writes the lookup tables; ``open_store`` registers them,
  one view per stored year and the all-years view in any session.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelore.functions.codes import quoted
from wavelore.operators.codebook import value_labels
from wavelore.operators.labelling import labelled_rows, unify_waves
from wavelore.operators.layout import layout_table
from wavelore.operators.variables import backfill_variable_labels, variable_labels, xport_variables
from wavelore.plans import store as st
from wavelore.sources.documents import documents_of_kind
from wavelore.sources.manifest import label_source_per_year, manifest_years
from wavelore.survey import LABEL_SUFFIX, Survey

VIEW_PREFIX = "survey"
LOOKUPS = ("variable_labels", "value_labels")
SUMMARY = "build_summary"
COPY = "survey_table"
CONCURRENT_WRITES = 8
YEAR_PART = "year_part"


def _schema_groups(survey: Survey, years: Iterable[int]) -> list[list[int]]:
    """Years that have rows, grouped by stored shape: same tables, same
    columns, same types."""
    groups: dict[tuple, list[int]] = {}
    for y in sorted({int(v) for v in years} & set(survey.year_tables), reverse=True):
        text = tuple(v.name for v in survey.year_variables.get(y, []) if v.is_text)
        key = (survey.year_tables[y], tuple(survey.year_columns(y)), text)
        groups.setdefault(key, []).append(y)
    return list(groups.values())


def store_rows(rows: DataFrame, root: str, batch: str | None = None) -> None:
    """Write labelled rows into one folder per year and log them.  The rows of a
    ``batch`` are first brought together by year, as batches are small and many;
    others are written by the task that labelled them."""
    spark = rows.sparkSession
    folder = st.versioned(root, st.WAVES)
    rows = rows.withColumn(YEAR_PART, F.col("YEAR"))
    if batch is not None:
        rows = rows.hint("rebalance", F.col(YEAR_PART))
    st.write_parquet(rows, folder, partition=YEAR_PART)
    st.record_years(spark, root, folder, YEAR_PART, batch)


def load_group(survey: Survey, root: str, years: list[int]) -> None:
    """Label, conform and store years of one shape with a single job (one
    scan of their tables)."""
    first = years[0]
    cols = survey.year_columns(first)
    text_vars = {v.name for v in survey.year_variables.get(first, []) if v.is_text}
    store_rows(labelled_rows(survey, cols, years=years, text_vars=text_vars), root)


def load_year(survey: Survey, root: str, year: int) -> None:
    """Label, conform and store one year, then log it as complete."""
    with st.years_side_by_side(survey.spark):
        load_group(survey, root, [int(year)])


def load_years(survey: Survey, root: str, years: Iterable[int], workers: int = CONCURRENT_WRITES) -> list[int]:
    """Store the given years as new versions (other years untouched).

    Years of the same shape share one write job, so each wave table is
    scanned once per distinct shape rather than once per year; independent
    jobs are submitted concurrently.
    """
    groups = _schema_groups(survey, years)
    with st.years_side_by_side(survey.spark), ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        list(pool.map(lambda g: load_group(survey, root, g), groups))
    return sorted(y for g in groups for y in g)


def stored_rows(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """Rows per stored year: ``year, rows``.

    Folders written by this store name their year, so tasks read row counts
    from file footers and no data; of files taken over from an earlier run
    they read the YEAR column."""
    current = st.current_paths(spark, root)
    paths = [p for y in sorted(years) for p in current.get(int(y), [])]
    named = F.regexp_extract("file", f"{YEAR_PART}=(-?[0-9]+)", 1).cast("smallint")
    count = F.count(F.lit(1)).alias("rows")
    out = spark.createDataFrame([], "year smallint, rows bigint")
    if own := [p for p in paths if f"{YEAR_PART}=" in p]:
        # Rows are counted by file first, so that a year is read from each path once.
        files = spark.read.schema("YEAR smallint").parquet(*own).groupBy(F.col("_metadata.file_path").alias("file")).agg(count)
        out = out.unionByName(files.groupBy(named.alias("year")).agg(F.sum("rows").alias("rows")))
    if adopted := [p for p in paths if f"{YEAR_PART}=" not in p]:
        out = out.unionByName(spark.read.schema("YEAR smallint").parquet(*adopted).groupBy(F.col("YEAR").alias("year")).agg(count))
    return out


def year_frames(spark: SparkSession, root: str, years: Iterable[int]) -> dict[int, DataFrame]:
    """Each stored year read with its own schema; footers of several years are
    read concurrently."""
    current = st.current_paths(spark, root)
    wanted = [int(y) for y in years if int(y) in current]
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        frames = list(pool.map(lambda y: st.read_parts(spark, current[y]), wanted))
    return dict(zip(wanted, frames))


def year_schemas(spark: SparkSession, root: str, years: Iterable[int]) -> dict[int, T.StructType]:
    """Each stored year's own schema (from the Parquet footers)."""
    return {y: df.schema for y, df in year_frames(spark, root, years).items()}


def stored_unified(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """All stored years stacked by column name, each read with its own
    schema: first-seen column order from the newest year; a column that is
    text in one year and numeric in another becomes text.

    Years whose stored schemas are identical are read by one scan, so the
    stack needs one union per distinct schema, not per year.
    """
    current = st.current_paths(spark, root)
    frames = year_frames(spark, root, years)
    years = sorted(frames, reverse=True)
    order: dict[str, None] = {}
    kinds: dict[str, set] = {}
    groups: dict[str, list[int]] = {}
    for y in years:
        schema = frames[y].schema
        groups.setdefault(schema.json(), []).append(y)
        for f in schema.fields:
            order.setdefault(f.name, None)
            kinds.setdefault(f.name, set()).add(isinstance(f.dataType, T.StringType))
    types = {}
    for y in years:
        for f in frames[y].schema.fields:
            types.setdefault(f.name, "string" if len(kinds[f.name]) > 1 else f.dataType.simpleString())
    parts = []
    for group_years in groups.values():
        schema = frames[group_years[0]].schema
        df = spark.read.schema(schema).parquet(*[p for y in group_years for p in current[y]])
        have = set(df.columns)
        parts.append(
            df.select(*[(F.col(c) if c in have else F.lit(None)).cast(types[c]).alias(c) for c in order])
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def lookup_tables(survey: Survey) -> tuple[DataFrame, DataFrame]:
    """``variable_labels`` and ``value_labels`` of the survey's manifest years
    (checkpointed once per survey; parsing layout pages fails here on a
    malformed page, naming its path)."""
    if "lookups" not in survey.derived:
        t = survey.tables
        pages = documents_of_kind(t.documents, ["layout_html"])
        layout = backfill_variable_labels(layout_table(pages), xport_variables(t.file_variables))
        survey.derived["lookups"] = (
            st.cut_lineage(variable_labels(t.manifest, layout)),
            st.cut_lineage(value_labels(t.manifest, survey.codebook)),
        )
    return survey.derived["lookups"]


def _register(spark: SparkSession, root: str, years: Iterable[int]) -> list[int]:
    """Create a view per stored year among ``years``, one over all of them, and
    one per lookup table; returns the years found."""
    frames = year_frames(spark, root, years)
    for y, df in frames.items():
        df.createOrReplaceTempView(f"{VIEW_PREFIX}_{y}")
    if frames:
        stored_unified(spark, root, frames).createOrReplaceTempView(VIEW_PREFIX)
    for name in LOOKUPS:
        table = st.read_stored_table(spark, root, name)
        if table is not None:
            table.createOrReplaceTempView(name)
    return sorted(frames, reverse=True)


def open_store(spark: SparkSession, root: str) -> list[int]:
    """Register the tables of a finished store in this session, without the
    survey's inputs: ``survey_<year>``, ``survey``, ``variable_labels`` and
    ``value_labels``.  Returns the stored years, newest first."""
    return _register(spark, root, st.current_paths(spark, root))


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, rows`` of every table that ``open_store`` registers."""
    years = sorted(st.current_paths(spark, root))
    # A year's rows count for its own table and for that of all years, so files are read once.
    tables = F.array(F.concat(F.lit(f"{VIEW_PREFIX}_"), F.col("year").cast("string")), F.lit(VIEW_PREFIX))
    per_table = stored_rows(spark, root, years).select(F.explode(tables).alias("table_name"), "rows")
    out = per_table.groupBy("table_name").agg(F.sum("rows").alias("rows"))
    for name in LOOKUPS:
        table = st.read_stored_table(spark, root, name)
        if table is not None:
            out = out.unionByName(table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return out.select("table_name", F.col("rows").cast("bigint").alias("rows"))


def opened_tables(spark: SparkSession, root: str) -> DataFrame:
    """Open a finished store (see ``open_store``) and list its tables:
    ``table_name, rows, columns``.  Needs nothing but the store and leaves it as it is."""
    years = open_store(spark, root)
    names = [f"{VIEW_PREFIX}_{y}" for y in years] + [VIEW_PREFIX] * bool(years)
    names += [name for name in LOOKUPS if st.read_stored_table(spark, root, name) is not None]
    widths = spark.createDataFrame([(n, len(spark.table(n).columns)) for n in names], "table_name string, columns int")
    return table_sizes(spark, root).join(F.broadcast(widths), "table_name").select("table_name", "rows", "columns").orderBy("table_name")


def publish_catalog(survey: Survey, root: str) -> DataFrame:
    """Write the lookup tables, register all tables of the store and report
    their sizes: ``table_name, rows``."""
    for name, df in zip(LOOKUPS, lookup_tables(survey)):
        st.write_table(df, root, name)
    open_store(survey.spark, root)
    return table_sizes(survey.spark, root)


def summary_rows(survey: Survey, root: str) -> DataFrame:
    """The four build facts: ``key, value`` for years_loaded, expected_rows,
    loaded_rows and distinct_columns."""
    spark = survey.spark
    years = sorted(st.current_paths(spark, root))
    expected = (
        survey.tables.manifest.where(F.col("kind") == "xpt_zip")
        .select("year", "records")
        .distinct()
        .agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("v"))
    )
    loaded = stored_rows(spark, root, years).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("v"))
    columns = {f.name for schema in year_schemas(spark, root, years).values() for f in schema.fields}
    facts = spark.createDataFrame(
        [("years_loaded", ",".join(str(y) for y in years)), ("distinct_columns", str(len(columns)))],
        "key string, value string",
    )
    return facts.unionByName(
        expected.select(F.lit("expected_rows").alias("key"), F.col("v").cast("string").alias("value"))
    ).unionByName(loaded.select(F.lit("loaded_rows").alias("key"), F.col("v").cast("string").alias("value")))


def record_summary(survey: Survey, root: str) -> None:
    """Write the build summary with the build time beside it."""
    built_at = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    stamp = survey.spark.range(1).select(F.lit("built_at").alias("key"), built_at.alias("value"))
    st.write_table(summary_rows(survey, root).unionByName(stamp).coalesce(1), root, SUMMARY)


def build_summary(spark: SparkSession, root: str) -> DataFrame:
    """The recorded build facts: ``key, value`` (see ``summary_rows``)."""
    return st.read_stored_table(spark, root, SUMMARY).where(F.col("key") != "built_at")


def complete_build(survey: Survey, root: str) -> None:
    """Build what the store lacks: manifest years that have rows but are not
    stored, and the lookup tables and summary if there was any such year."""
    stored = {int(r["year"]) for r in st.completed(survey.spark, root).collect()}
    wanted = {int(r["year"]) for r in manifest_years(survey.tables.manifest).collect()}
    missing = (wanted & set(survey.year_tables)) - stored
    if missing or st.read_stored_table(survey.spark, root, SUMMARY) is None:
        load_years(survey, root, missing)
        publish_catalog(survey, root)
        record_summary(survey, root)


def full_build(survey: Survey, root: str) -> DataFrame:
    """Rebuild every manifest year, then publish lookups and catalog.

    Returns one row per manifest year: ``year, rows, stored_columns,
    labelled_columns, label_source``; a year whose data has not arrived has 0
    rows and is not stored.
    """
    spark = survey.spark
    years = [int(r["year"]) for r in manifest_years(survey.tables.manifest).collect()]
    # parse every codebook document; a malformed layout page fails here naming its path
    lookup_tables(survey)
    load_years(survey, root, years)
    publish_catalog(survey, root)
    record_summary(survey, root)
    shape = spark.createDataFrame(
        [
            (
                y,
                len(survey.year_columns(y)),
                sum(1 for c in survey.year_columns(y) if c.endswith(LABEL_SUFFIX)),
            )
            for y in years
        ],
        "year smallint, stored_columns int, labelled_columns int",
    )
    sources = label_source_per_year(survey.tables.manifest).select("year", F.col("kind").alias("label_source"))
    return (
        shape.join(stored_rows(spark, root, years), "year", "left")
        .join(sources, "year", "left")
        .select("year", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "stored_columns", "labelled_columns", "label_source")
        .orderBy("year")
    )


def incremental_load(survey: Survey, root: str, earlier: DataFrame | None = None) -> DataFrame:
    """Load only manifest years without complete stored output.

    ``earlier`` is a file list from a previous run (``year, path,
    file_bytes, complete, written_at``); its complete years are taken into the
    store's log as they are.  Returns one row per manifest year: ``year,
    action, rows`` with action ``skip``, ``load``, or ``no data`` for a year
    whose data has not arrived; rows is NULL unless loaded.  Stored years
    missing from the manifest are ignored.
    """
    spark = survey.spark
    years = manifest_years(survey.tables.manifest)
    if earlier is not None:
        st.adopt_files(spark, root, earlier.join(years, "year", "left_semi"))
    pending = [int(r["year"]) for r in years.join(st.completed(spark, root), "year", "left_anti").collect()]
    loaded = load_years(survey, root, pending)
    action = F.when(F.col("year").isin(loaded), "load").when(F.col("year").isin(pending), "no data").otherwise("skip")
    return (
        years.join(stored_rows(spark, root, loaded), "year", "left")
        .select("year", action.alias("action"), F.col("rows").cast("bigint").alias("rows"))
        .orderBy("year")
    )


def wave_scan(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """Per stored year asked for: ``year, rows, columns`` with the width of
    that year's own schema; years not stored give no row."""
    frames = year_frames(spark, root, years)
    have = sorted(frames)
    widths = spark.createDataFrame(
        [(y, len(frames[y].columns)) for y in have], "year smallint, columns int"
    )
    return widths.join(stored_rows(spark, root, have), "year").select("year", "rows", "columns").orderBy("year")


def column_catalog(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """Leaf columns of each stored year in file order:
    ``year, ordinal, column, type``."""
    rows = []
    for y, schema in year_schemas(spark, root, years).items():
        for i, f in enumerate(schema.fields, start=1):
            rows.append((y, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "year smallint, ordinal int, column string, type string").orderBy("year", "ordinal")


def materialize(survey: Survey, root: str, view: str | None = None) -> DataFrame:
    """Copy the all-years labelled table into a self-contained table
    partitioned by YEAR.  The new copy becomes the store's current one in place
    of any earlier copy, and the catalog's view ``view``, if named, shows it.
    Returns it with the columns in their original order and YEAR as smallint."""
    spark = survey.spark
    unified = unify_waves(survey)
    with st.years_side_by_side(spark):
        path = st.write_table(unified, root, COPY, partition="YEAR")
    columns = [f"CAST({quoted(c)} AS SMALLINT) AS YEAR" if c == "YEAR" else quoted(c) for c in unified.columns]
    if view:
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(view)} AS SELECT {', '.join(columns)} FROM parquet.{quoted(path)}")
    return spark.read.parquet(path).selectExpr(*columns)


def wave_write(survey: Survey, root: str, year: int, force: bool = False) -> DataFrame:
    """Store one year (replacing it only when ``force`` or not yet complete)
    and return its rows read back from the store."""
    done = {int(r["year"]) for r in st.completed(survey.spark, root).collect()}
    if force or int(year) not in done:
        load_year(survey, root, year)
    return st.read_year(survey.spark, root, year)

