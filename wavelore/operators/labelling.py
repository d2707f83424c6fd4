"""Labelling respondent rows: a readable companion beside every coded column.

Wide form.  Each wave table is joined to a small *code table* with one row per
year and one column per bound variable, and a single projection adds
``<VAR>_lbl`` after every bound column.  The code table is sized by the
codebook, not by respondents, and is stored as Parquet, so Spark knows its
size: it is broadcast while that is within Spark's own threshold, which makes
labelling one narrow stage.  A larger one is joined by shuffle, where adaptive
execution splits years with many rows.

The join may copy the codes into every row, so numeric variables bring only what
they need: the labels of codes under 100 as a list, in which a number finds its
label by position, and the other labelled codes, if any, as maps.  Codes in maps
are kept in several small ones, chosen by the code's hash, so a lookup stays
short for long code lists too.

Long form.  ``label_columns`` emits one row per (row, bound variable) with the
raw value and its label, for coverage and quality reports.  There the codes are
a table with one row per year, variable and code, joined to the cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.functions.codes import BLANK_KEY, as_number_sql, code_key, code_key_sql, decimal_text_sql, narrow_sql, quoted
from wavelore.plans.store import stored_copy
from wavelore.sources.tables import YEAR_COLUMN
from wavelore.survey import LABEL_SUFFIX, Survey, year_in

MAP_YEAR = "_map_year"

#: Whole-number codes that are listed by position.
LISTED_CODE = "^(0|[1-9][0-9]?)$"

#: The longest method, in bytes of code, that the JVM compiles to machine code.
COMPILED_METHOD = 8000
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def compile_projections(spark: SparkSession) -> None:
    """Have Spark split the code of wide projections into methods that the JVM
    compiles; it interprets longer ones, several times slower.  A limit that the
    session names itself is kept."""
    if spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, COMPILED_METHOD)


def map_column(var: str) -> str:
    return f"_codes_{var}"


def list_column(var: str) -> str:
    return f"_listed_{var}"


def other_column(var: str) -> str:
    return f"_other_{var}"


def listed_labels(codes: Column) -> Column:
    """The labels of a map's codes under 100 by position: that of a blank cell
    first, then those of 0, 1, 2 and so on up to the largest labelled one."""
    labelled = F.map_filter(codes, lambda code, label: label.isNotNull() & code.rlike(LISTED_CODE))
    largest = F.coalesce(F.array_max(F.transform(F.map_keys(labelled), lambda code: code.cast("int"))), F.lit(-1))
    return F.transform(
        F.sequence(F.lit(-1), largest),
        lambda code: F.try_element_at(codes, F.when(code < 0, BLANK_KEY).otherwise(code.cast("string"))),
    )


def hashed_maps(codes: Column) -> Column:
    """A map in several smaller ones: a code is in the one at its hash modulo
    their number, which is about the root of the number of codes."""
    parts = F.ceil(F.sqrt(F.size(codes))).cast("int")
    return F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda part: F.map_filter(codes, lambda code, _: F.pmod(F.hash(code), parts) == part),
    )


def code_maps(survey: Survey, variables: list[str]) -> DataFrame:
    """One row per year with the sentinel-nulled codes of the format each
    variable is bound to that year (NULL where unbound), in three columns per
    variable: all codes as ``hashed_maps``, the ``listed_labels``, and the
    ``hashed_maps`` of the labelled codes that are not listed (NULL if none)."""
    codes = survey.labelling_codebook.groupBy("year", "format").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "label"))).alias("labels")
    )
    other = F.map_filter("labels", lambda code, label: label.isNotNull() & ~code.rlike(LISTED_CODE) & code.rlike("^-?[0-9]+$"))
    per_format = codes.withColumn("unlisted", other).select(
        "year",
        "format",
        hashed_maps(F.col("labels")).alias("codes"),
        listed_labels(F.col("labels")).alias("listed"),
        F.when(F.size("unlisted") > 0, hashed_maps(F.col("unlisted"))).alias("other"),
    )
    bound = survey.bindings.where(F.col("format").isNotNull() & F.col("var").isin(variables))
    joined = bound.join(per_format, ["year", "format"])
    columns = {"codes": map_column, "listed": list_column, "other": other_column}
    return joined.groupBy(F.col("year").alias(MAP_YEAR)).agg(
        *[
            F.first(F.when(F.col("var") == v, F.col(kept)), ignorenulls=True).alias(name(v))
            for v in variables
            for kept, name in columns.items()
        ]
    )


def survey_code_maps(survey: Survey) -> DataFrame:
    """The code table of every bound variable, stored once per survey."""
    maps = survey.derived.get("code_maps")
    if maps is None:
        bound = sorted({v.name for vs in survey.year_variables.values() for v in vs if v.format})
        maps = stored_copy(code_maps(survey, bound).coalesce(1))
        survey.derived["code_maps"] = maps
    return maps


def attach_codes(survey: Survey, df: DataFrame, types: dict[str, bool], label_vars: list[str]) -> DataFrame:
    """Make the codes of ``label_vars`` available on every row of ``df``, whose
    columns are text or not by ``types``."""
    maps = survey_code_maps(survey)
    present = []
    for v in label_vars:
        if v in types and map_column(v) in maps.columns:
            present += [map_column(v)] if types[v] else [list_column(v), other_column(v)]
    if not present:
        return df
    maps = maps.select(MAP_YEAR, *present)
    return df.join(maps, df[YEAR_COLUMN] == maps[MAP_YEAR], "left").drop(MAP_YEAR)


def label_sql(df: DataFrame, var: str, is_text: bool) -> str:
    """SQL text of the label of ``var`` on a row of ``df`` with codes attached."""
    key = code_key_sql(quoted(var), is_text)
    if map_column(var) in df.columns:
        return lookup_sql(var, key)
    if list_column(var) not in df.columns:
        return "CAST(NULL AS STRING)"
    number, listed, other = as_number_sql(quoted(var), is_text), quoted(list_column(var)), quoted(other_column(var))
    # NaN is above every number, and an infinity has the key of a blank cell
    return (
        f"CASE WHEN {number} > -1 AND {number} < size({listed}) - 1 THEN get({listed}, CAST({number} AS INT) + 1) "
        f"WHEN {number} IS NULL OR NOT abs({number}) < CAST('Infinity' AS DOUBLE) THEN get({listed}, 0) "
        f"WHEN {other} IS NOT NULL THEN {lookup_sql(var, key, other_column)} END"
    )


def lookup_sql(var: str, key: str, column: Callable[[str], str] = map_column) -> str:
    """SQL text of the label that the attached codes of ``var`` give a code key."""
    codes = quoted(column(var))
    return f"try_element_at(get({codes}, pmod(hash({key}), size({codes}))), {key})"


def value_sql(var: str, is_text: bool, out_text: bool, guard: str | None, conform: bool = True, keep_double: bool = False) -> str:
    """SQL text of a variable as stored: numbers narrowed to float (NaN to
    NULL, kept as double on request), text kept; text output writes numbers as
    decimal text.  NULL where ``guard`` is false (years whose file does not hold the variable).
    Without ``conform`` numbers stay the delivered doubles."""
    col = quoted(var)
    if not conform:
        val = f"CAST({col} AS STRING)" if out_text else as_number_sql(col, is_text)
    elif is_text and out_text:
        val = f"CAST({col} AS STRING)"
    elif keep_double and not out_text:
        val = f"nanvl({as_number_sql(col, is_text)}, NULL)"
    elif is_text:
        val = narrow_sql(f"try_cast({col} AS DOUBLE)")
    else:
        val = narrow_sql(f"CAST({col} AS DOUBLE)")
        if out_text:
            val = decimal_text_sql(val)
    return val if guard is None else f"CASE WHEN {guard} THEN {val} END"


def labelled_rows(
    survey: Survey,
    columns: list[str],
    years: list[int] | None = None,
    text_vars: set[str] | None = None,
    conform: bool = True,
) -> DataFrame:
    """Rows of every wave table projected to ``columns`` (``YEAR``, variables
    and ``<VAR>_lbl`` companions), labelled and conformed.

    ``years`` restricts the rows by file year (pushed to the scan).
    ``text_vars`` are variables written as text in the output; by default a
    variable is text when it is text in any year holding it.  Without
    ``conform`` values keep their delivered type (double or text).
    """
    label_vars = [c[: -len(LABEL_SUFFIX)] for c in columns if c.endswith(LABEL_SUFFIX)]
    value_vars = [c for c in columns if c != "YEAR" and not c.endswith(LABEL_SUFFIX)]
    if text_vars is None:
        text_vars = {v for v in set(value_vars) | set(label_vars) if any(survey.variable_is_text(v).values())}
    parts = []
    waves = survey.tables.waves
    if years is not None:
        holding = {name for y in years for name in survey.year_tables.get(int(y), ())}
        waves = {n: df for n, df in waves.items() if n in holding} or dict(list(waves.items())[:1])
    for name, df in waves.items():
        if years is not None:
            df = df.where(F.col(YEAR_COLUMN).isin(list(years)))
        parts.append(label_frame(survey, df, name, columns, text_vars, years, conform))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_frame(
    survey: Survey,
    df: DataFrame,
    table: str,
    columns: list[str],
    text_vars: set[str],
    years: list[int] | None = None,
    conform: bool = True,
) -> DataFrame:
    """Label and conform one frame shaped like wave table ``table`` (a
    static table or a stream of its deliveries): one join to the code table,
    then one projection to ``columns``."""
    compile_projections(survey.spark)
    types = survey.table_types[table]
    label_vars = [c[: -len(LABEL_SUFFIX)] for c in columns if c.endswith(LABEL_SUFFIX)]
    value_vars = [c for c in columns if c != "YEAR" and not c.endswith(LABEL_SUFFIX)]
    needed = {YEAR_COLUMN} | {v for v in set(value_vars) | set(label_vars) if v in types}
    df = df.select(*sorted(needed))
    df = attach_codes(survey, df, types, label_vars)
    exprs = []
    for c in columns:
        if c == "YEAR":
            sql = f"CAST({YEAR_COLUMN} AS SMALLINT)"
        elif c.endswith(LABEL_SUFFIX):
            v = c[: -len(LABEL_SUFFIX)]
            sql = label_sql(df, v, types[v]) if v in types else "CAST(NULL AS STRING)"
        else:
            out_text = c in text_vars
            if c in types:
                sql = value_sql(c, types[c], out_text, survey.year_guard(c, table, years), conform, c in survey.keep_double)
            else:
                sql = f"CAST(NULL AS {'STRING' if out_text else 'FLOAT' if conform and c not in survey.keep_double else 'DOUBLE'})"
        exprs.append(f"{sql} AS {quoted(c)}")
    return df.selectExpr(*exprs)


def unify_waves(survey: Survey, columns: list[str] | None = None) -> DataFrame:
    """All years stacked by column name: NULL where a year lacks a column,
    repeated rows kept.  Columns come in first-seen order from the newest
    year to the oldest; a variable that is text in one year and numeric in
    another is text everywhere.  ``columns`` selects a subset (in that
    order) without computing the rest."""
    all_columns = survey.unified_columns()
    if columns is None:
        columns = all_columns
    return labelled_rows(survey, list(columns))


def wave_year(survey: Survey, year: int, labels: bool = True) -> DataFrame:
    """One year in its stored shape: ``YEAR``, then the year's variables in
    file order (numbers as float, text as text), each bound one followed by
    its label companion when ``labels``."""
    cols = survey.year_columns(year)
    if not labels:
        cols = [c for c in cols if not c.endswith(LABEL_SUFFIX)]
    text_vars = {v.name for v in survey.year_variables.get(year, []) if v.is_text}
    return labelled_rows(survey, cols, years=[year], text_vars=text_vars)


def survey_code_rows(survey: Survey) -> DataFrame:
    """The labelled codes of every bound variable, one per row, stored once per
    survey: ``_map_year, _var, _code, label``."""
    rows = survey.derived.get("code_rows")
    if rows is None:
        maps = survey_code_maps(survey)
        prefix = map_column("")
        per_var = [F.struct(F.lit(c[len(prefix) :]).alias("_var"), F.col(c).alias("codes")) for c in maps.columns if c.startswith(prefix)]
        parts = maps.select(MAP_YEAR, F.inline(F.array(*per_var))).select(MAP_YEAR, "_var", F.explode("codes").alias("codes"))
        codes = parts.select(MAP_YEAR, "_var", F.explode("codes").alias("_code", "label")).where("label IS NOT NULL")
        rows = stored_copy(codes.coalesce(1))
        survey.derived["code_rows"] = rows
    return rows


def label_columns(survey: Survey) -> DataFrame:
    """Long form: one row per delivered row and variable bound in its year:
    ``file_year, CASEID, var, value, label`` with the raw double value."""
    compile_projections(survey.spark)
    parts = []
    for name, df in survey.tables.waves.items():
        types = survey.table_types[name]
        cells = []
        for v in sorted(types):
            years = survey.bound_years(v)
            if not survey.table_years(name) & set(years):
                continue
            value = F.col(v).try_cast("double") if types[v] else F.col(v).cast("double")
            number = F.expr(as_number_sql(quoted(v), types[v]))
            cell = F.struct(F.lit(v).alias("var"), value.alias("value"), number.alias("number"))
            cells.append(cell if survey.table_years(name) <= set(years) else F.when(year_in(years), cell))
        if not cells:
            continue
        exploded = df.where(F.col(YEAR_COLUMN).isNotNull()).select(
            F.col(YEAR_COLUMN).cast("smallint").alias(YEAR_COLUMN),
            (F.col("CASEID") if "CASEID" in types else F.lit(None)).cast("double").alias("CASEID"),
            F.explode(F.array(*cells)).alias("_cell"),
        )
        parts.append(exploded.where("_cell IS NOT NULL").select(YEAR_COLUMN, "CASEID", "_cell.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    codes = survey_code_rows(survey)
    same = (F.col(YEAR_COLUMN) == F.col(MAP_YEAR)) & (F.col("var") == F.col("_var")) & (F.col("_key") == F.col("_code"))
    return out.withColumn("_key", code_key("number")).join(codes, same, "left").select(YEAR_COLUMN, "CASEID", "var", "value", "label")
