"""Quality and profiling reports over respondent rows and codebooks.

Reports on respondent rows aggregate per year first (one partial row per
group and task), and only the tiny per-year results are reshaped into long
form; nothing is exploded to one row per cell unless the report is about
individual codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelore.functions.codes import as_number_sql, code_key_sql, is_sentinel, quoted
from wavelore.functions.stats import era_weight
from wavelore.operators.weighted import respondents_by_year
from wavelore.plans.store import stored_copy
from wavelore.sources.manifest import expected_records, manifest_years
from wavelore.sources.tables import YEAR_COLUMN
from wavelore.survey import Survey, year_in


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resent_records(waves: dict[str, DataFrame]) -> DataFrame:
    """Re-sent copies per yearly file: ``YEAR, rows, copies`` where copies
    are rows identical in every column to an earlier row of the same file
    (NULL equals NULL, NaN equals NaN).

    Identical rows share their case number, so only rows whose case number
    recurs within the year are compared in full; the recurring numbers are
    stored first, which lets Spark broadcast them when they are few."""
    parts = []
    year = F.col(YEAR_COLUMN).cast("smallint").alias("YEAR")
    for df in waves.values():
        cases = df.groupBy(YEAR_COLUMN, "CASEID").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(cases.groupBy(year).agg(F.sum("_n").alias("rows"), F.lit(0).alias("copies")))
        again = stored_copy(cases.where("_n > 1").select(F.col(YEAR_COLUMN).alias("_y"), F.col("CASEID").alias("_c")))
        same = df[YEAR_COLUMN].eqNullSafe(again["_y"]) & df["CASEID"].eqNullSafe(again["_c"])
        groups = df.join(again, same, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.groupBy(year).agg(F.lit(0).alias("rows"), F.sum(F.col("_n") - 1).alias("copies")))
    return _union(parts).groupBy("YEAR").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("copies").cast("bigint").alias("copies")
    ).orderBy("YEAR")


def approx_column_cardinality(survey: Survey, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values of every variable in every year:
    ``YEAR, var, distinct_values`` (NaN counts as one value).

    One HyperLogLog sketch per column and year over a 64-bit hash of the
    value, merged across tasks; no per-cell rows are materialised.  Sketches
    stay exact while small and reach about 0.8% relative error at
    ``lg_config_k = 14``.
    """
    parts = []
    for name, df in survey.tables.waves.items():
        cols = [c for c in df.columns if c != YEAR_COLUMN]
        wide = df.groupBy(F.col(YEAR_COLUMN).cast("smallint").alias("YEAR")).agg(
            *[
                F.hll_sketch_estimate(
                    F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))), lg_config_k)
                ).alias(f"_d{i}")
                for i, c in enumerate(cols)
            ]
        )
        parts.append(_long_named(wide, cols, "distinct_values"))
    present = survey.variables.select(F.col("year").alias("YEAR"), "var").distinct()
    return (
        _union(parts)
        .join(present, ["YEAR", "var"], "left_semi")
        .select("YEAR", "var", F.col("distinct_values").cast("bigint").alias("distinct_values"))
        .orderBy("YEAR", "var")
    )


def _long_named(wide: DataFrame, cols: list[str], metric: str) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("var"), F.col(f"_d{i}").alias(metric)) for i, c in enumerate(cols)])
    )
    return wide.select("YEAR", stacked.alias("_c")).select("YEAR", "_c.var", f"_c.{metric}")


def code_frequencies(survey: Survey, variables: set[str] | None = None) -> DataFrame | None:
    """Rows per year, bound variable and delivered value:
    ``YEAR, var, num, n, w`` where ``num`` is the cell read as a number (NULL
    and NaN kept as their own groups) and ``w`` the rows' total weight, not
    computed where it isn't used.  ``variables`` restricts what is read;
    None if no table holds any of them.

    Cells are exploded only for variables bound in the row's year and are
    counted map-side in the same stage, so what is shuffled is one row per
    distinct (year, variable, value) and task, whatever the row count.
    """
    parts = []
    for name, df in survey.tables.waves.items():
        types = survey.table_types[name]
        label_vars = [v for v in sorted(types) if survey.bound_years(v) and (variables is None or v in variables)]
        if not label_vars:
            continue
        cells = [
            F.when(
                year_in(survey.bound_years(v)),
                F.struct(F.lit(v).alias("var"), F.expr(as_number_sql(quoted(v), types[v])).alias("num")),
            )
            for v in label_vars
        ]
        exploded = df.select(
            F.col(YEAR_COLUMN).cast("smallint").alias("YEAR"),
            era_weight(F.col(YEAR_COLUMN), df.columns).alias("w"),
            F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("_c"),
        )
        parts.append(exploded.groupBy("YEAR", "_c.var", "_c.num").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")))
    return _union(parts) if parts else None


def _keyed_frequencies(survey: Survey) -> DataFrame:
    """Code frequencies with each value's code key and its label in the
    year's bound format (NULL when unmatched or a sentinel)."""
    freq = code_frequencies(survey).withColumn("code", F.expr(code_key_sql("num")))
    bound = survey.bindings.where(F.col("format").isNotNull()).select(F.col("year").alias("YEAR"), "var", "format")
    codes = survey.labelling_codebook.select(
        F.col("year").alias("YEAR"), "format", F.col("value").alias("code"), "label", F.lit(True).alias("known")
    )
    return freq.join(bound, ["YEAR", "var"]).join(codes, ["YEAR", "format", "code"], "left")


def label_coverage(survey: Survey) -> DataFrame:
    """Per year and bound variable: ``YEAR, var, rows, labelled`` where
    ``labelled`` counts rows whose label is not NULL."""
    keyed = _keyed_frequencies(survey)
    return (
        keyed.groupBy("YEAR", "var")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("label").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("labelled"),
        )
        .orderBy("YEAR", "var")
    )


def unmatched_codes(survey: Survey) -> DataFrame:
    """Codes in the data that the bound format of that year has no key for:
    ``YEAR, var, code, n``; sentinel codes are left out."""
    keyed = _keyed_frequencies(survey)
    missing = keyed.where(F.col("known").isNull() & ~is_sentinel(F.col("code"), survey.sentinel_codes))
    return (
        missing.groupBy("YEAR", "var", "code")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy("YEAR", "var", "code")
    )


def range_keys(codebook: DataFrame) -> DataFrame:
    """Keys of a codebook that stand for a range of codes:
    ``YEAR, format, range_key, label, low, high``; a reversed range holds nothing."""
    pattern = r"^(-?[0-9]+) *- *(-?[0-9]+)$"
    bound = lambda n: F.regexp_extract("value", pattern, n).try_cast("decimal(38,0)")
    return (
        codebook.where(F.col("value").rlike(pattern))
        .select(F.col("year").alias("YEAR"), "format", F.col("value").alias("range_key"), "label", bound(1).alias("low"), bound(2).alias("high"))
        .where("low <= high")
    )


def code_range_coverage(survey: Survey) -> DataFrame:
    """Codes in the data that lie in a range of their bound format, which
    labelling by exact key leaves without a label: ``YEAR, var, code,
    range_key, label, n``.

    Only variables with a range in some year are read, and rows are counted
    by code before ranges are looked up."""
    ranges = range_keys(survey.codebook).join(survey.bindings.withColumnRenamed("year", "YEAR"), ["YEAR", "format"])
    variables = {r["var"] for r in ranges.select("var").distinct().collect()}
    counted = code_frequencies(survey, variables)
    if counted is None:
        return survey.spark.createDataFrame([], "YEAR smallint, var string, code string, range_key string, label string, n bigint")
    codes = counted.groupBy("YEAR", "var", F.expr(code_key_sql("num")).alias("code")).agg(F.sum("n").alias("n"))
    number = F.col("code").try_cast("decimal(38,0)")
    return (
        codes.join(ranges, ["YEAR", "var"])
        .where(number.between(F.col("low"), F.col("high")))
        .select("YEAR", "var", "code", "range_key", "label", "n")
        .orderBy("YEAR", "var", number, "low")
    )


def codebook_report(survey: Survey, descriptions: DataFrame) -> DataFrame:
    """The codebook with frequencies: ``YEAR, var, description, value, label, n,
    pct, weighted_pct`` for every variable bound in a year.

    Each row of the data counts at one value: the key equal to its code, else
    the first range that holds it, else ``OTHER``, else the code itself,
    without a label.  Keys that nobody gave have ``n`` 0.  ``descriptions``
    holds ``var, year, label``.
    """
    bound = survey.bindings.where("format IS NOT NULL").select(F.col("year").alias("YEAR"), "var", "format")
    keys = survey.codebook.withColumnRenamed("year", "YEAR")
    codes = code_frequencies(survey).groupBy("YEAR", "var", F.expr(code_key_sql("num")).alias("code")).agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    number = F.col("code").try_cast("decimal(38,0)")
    first_range = (
        codes.join(bound, ["YEAR", "var"])
        .join(range_keys(survey.codebook), ["YEAR", "format"])
        .where(number.between(F.col("low"), F.col("high")))
        .groupBy("YEAR", "var", "code")
        .agg(F.min_by("range_key", F.struct("low", "high", "range_key")).alias("range_key"))
    )
    other = keys.where("upper(value) = 'OTHER'").groupBy("YEAR", "format").agg(F.min("value").alias("other"))
    exact = keys.select("YEAR", "format", F.col("value").alias("code"), F.col("value").alias("exact"))
    counted = (
        codes.join(bound, ["YEAR", "var"])
        .join(exact, ["YEAR", "format", "code"], "left")
        .join(first_range, ["YEAR", "var", "code"], "left")
        .join(other, ["YEAR", "format"], "left")
        .groupBy("YEAR", "var", F.coalesce("exact", "range_key", "other", "code").alias("value"))
        .agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    )
    totals = codes.groupBy("YEAR", "var").agg(F.sum("n").alias("all_n"), F.sum("w").alias("all_w"))
    count = lambda column: F.coalesce(column, F.lit(0))
    return (
        bound.join(keys, ["YEAR", "format"])
        .select("YEAR", "var", "value", "label")
        .join(counted, ["YEAR", "var", "value"], "full")
        .join(totals, ["YEAR", "var"])
        .join(descriptions.select(F.col("year").alias("YEAR"), "var", F.col("label").alias("description")), ["YEAR", "var"], "left")
        .select(
            "YEAR",
            "var",
            "description",
            "value",
            "label",
            count("n").cast("bigint").alias("n"),
            (100.0 * count("n") / F.col("all_n")).alias("pct"),
            (100.0 * count("w") / F.col("all_w")).alias("weighted_pct"),
        )
        .orderBy("YEAR", "var", "value")
    )


def type_conflicts(survey: Survey) -> DataFrame:
    """Variables that are text in some years and numeric in others:
    ``var, text_years, numeric_years`` (ascending years)."""
    spark = survey.spark
    rows = []
    for year, tables in survey.year_tables.items():
        for table in tables:
            for var, is_text in survey.table_types[table].items():
                rows.append((int(year), var, bool(is_text)))
    kinds = spark.createDataFrame(rows, "year smallint, var string, is_text boolean")
    present = survey.variables.select("year", "var").distinct()
    typed = present.join(kinds, ["year", "var"])
    return (
        typed.groupBy("var")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("is_text"), F.col("year")))).alias("text_years"),
            F.sort_array(F.collect_set(F.when(~F.col("is_text"), F.col("year")))).alias("numeric_years"),
        )
        .where((F.size("text_years") > 0) & (F.size("numeric_years") > 0))
        .orderBy("var")
    )


def validate_row_counts(manifest: DataFrame, waves: dict[str, DataFrame]) -> DataFrame:
    """Loaded rows per year against the manifest's published counts:
    ``year, expected, loaded, status``."""
    loaded = respondents_by_year(waves).select(F.col("YEAR").alias("year"), F.col("n").alias("loaded"))
    years = manifest_years(manifest)
    expected = years.join(expected_records(manifest), "year", "left")
    both = expected.join(loaded, "year", "full")
    status = (
        F.when(F.col("loaded").isNull(), "not loaded")
        .when(F.col("expected").isNull(), "no expectation")
        .when(F.col("expected") == F.col("loaded"), "match")
        .otherwise("mismatch")
    )
    return both.select("year", "expected", "loaded", status.alias("status")).orderBy("year")


def label_drift(value_labels: DataFrame) -> DataFrame:
    """Codes whose label text changes from one documented year to the next
    for the same format: ``var, value, year, previous_year, previous_label,
    label``; NULL differs from any text."""
    w = Window.partitionBy("var", "value").orderBy("year")
    prev = value_labels.select(
        "var", "value", "year", "label",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("label").over(w).alias("previous_label"),
    )
    return prev.where(F.col("previous_year").isNotNull() & ~F.col("label").eqNullSafe(F.col("previous_label"))).select(
        "var", "value", "year", "previous_year", "previous_label", "label"
    ).orderBy("var", "value", "year")


def describe_codes(value_labels: DataFrame, var: str = "AGEYRS", year: int = 2016) -> DataFrame:
    """A format's codes in one year: integer codes in numeric order, then
    range, text and padded keys by text."""
    integer = F.when(F.col("value").rlike("^(0|-?[1-9][0-9]*)$"), F.col("value").cast("decimal(38,0)"))
    return (
        value_labels.where((F.col("var") == var) & (F.col("year") == year))
        .select("value", "label", integer.alias("_n"))
        .orderBy(F.col("_n").asc_nulls_last(), F.col("value"))
        .select("value", "label")
    )


def late_interviews(waves: dict[str, DataFrame], date_column: str = "INTVDATE") -> DataFrame:
    """Field-period spill-over per yearly file: ``YEAR, rows, dated,
    later_year, share_later`` where ``dated`` counts rows whose interview
    date (``MMDDYYYY`` text) parses, and ``later_year`` those dated in a
    calendar year after the file's year.  Undated, blank or malformed dates
    are counted in ``rows`` only."""
    parts = []
    for df in waves.values():
        if date_column not in df.columns:
            continue
        text = F.trim(F.col(date_column).cast("string"))
        when = F.try_to_date(text, "MMddyyyy")
        parts.append(
            df.select(F.col(YEAR_COLUMN).cast("smallint").alias("YEAR"), F.when(text.rlike(r"^\d{8}$"), when).alias("d"))
        )
    rows = _union(parts)
    return (
        rows.groupBy("YEAR")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("d").alias("dated"),
            F.count_if(F.year("d") > F.col("YEAR")).alias("later_year"),
        )
        .select("YEAR", "rows", "dated", "later_year", (F.col("later_year") / F.col("dated")).alias("share_later"))
        .orderBy("YEAR")
    )


def year_counts(waves: dict[str, DataFrame]) -> DataFrame:
    """Rows per year: ``year, rows``."""
    return respondents_by_year(waves).select(F.col("YEAR").alias("year"), F.col("n").alias("rows"))



# Reference SQL (DuckDB, over the input tables as views).
VALIDATE_ROW_COUNTS_SQL = """
WITH loaded AS (
    SELECT file_year AS year, count(*) AS loaded FROM (
        SELECT file_year FROM early_waves UNION ALL SELECT file_year FROM mid_waves
        UNION ALL SELECT file_year FROM dual_waves) GROUP BY 1
), years AS (SELECT DISTINCT year FROM wave_manifest),
expected AS (SELECT year, max(records) AS expected FROM wave_manifest WHERE kind = 'xpt_zip' GROUP BY 1),
m AS (SELECT y.year, e.expected FROM years y LEFT JOIN expected e USING (year))
SELECT CAST(coalesce(m.year, l.year) AS SMALLINT) AS year, CAST(m.expected AS BIGINT) AS expected,
       CAST(l.loaded AS BIGINT) AS loaded,
       CASE WHEN l.loaded IS NULL THEN 'not loaded' WHEN m.expected IS NULL THEN 'no expectation'
            WHEN m.expected = l.loaded THEN 'match' ELSE 'mismatch' END AS status
FROM m FULL OUTER JOIN loaded l ON m.year = l.year ORDER BY 1
"""

CODE_KEY_SQL = """
WITH rows AS (
    SELECT file_year, CASEID, HLTHRATE, TRY_CAST(CTYCODE AS DOUBLE) AS cty FROM early_waves
    UNION ALL SELECT file_year, CASEID, HLTHRATE, CTYCODE FROM mid_waves
    UNION ALL SELECT file_year, CASEID, HLTHRATE, CTYCODE FROM dual_waves
)
SELECT CAST(file_year AS SMALLINT) AS file_year, CASEID,
       CASE WHEN HLTHRATE IS NULL OR isnan(HLTHRATE) THEN 'BLANK'
            ELSE CAST(CAST(trunc(HLTHRATE) AS BIGINT) AS VARCHAR) END AS hlthrate_key,
       CASE WHEN cty IS NULL OR isnan(cty) THEN 'BLANK'
            ELSE CAST(CAST(trunc(cty) AS BIGINT) AS VARCHAR) END AS ctycode_key
FROM rows
"""

RESENT_RECORDS_SQL = """
WITH g AS (
    SELECT file_year, count(*) AS r, count(DISTINCT e) AS d FROM early_waves e GROUP BY 1
    UNION ALL
    SELECT file_year, count(*), count(DISTINCT m) FROM mid_waves m GROUP BY 1
    UNION ALL
    SELECT file_year, count(*), count(DISTINCT x) FROM dual_waves x GROUP BY 1
)
SELECT CAST(file_year AS SMALLINT) AS YEAR, CAST(sum(r) AS BIGINT) AS rows, CAST(sum(r - d) AS BIGINT) AS copies
FROM g GROUP BY 1 ORDER BY 1
"""

LATE_INTERVIEWS_SQL = """
WITH r AS (
    SELECT file_year, trim(INTVDATE) AS t FROM early_waves
    UNION ALL SELECT file_year, trim(INTVDATE) FROM mid_waves
    UNION ALL SELECT file_year, trim(INTVDATE) FROM dual_waves
), d AS (
    SELECT file_year, CASE WHEN regexp_full_match(t, '[0-9]{8}') THEN try_strptime(t, '%m%d%Y') END AS d FROM r
)
SELECT CAST(file_year AS SMALLINT) AS YEAR, count(*) AS rows, count(d) AS dated,
       count(*) FILTER (WHERE year(d) > file_year) AS later_year,
       (count(*) FILTER (WHERE year(d) > file_year)) / count(d) AS share_later
FROM d GROUP BY 1 ORDER BY 1
"""
