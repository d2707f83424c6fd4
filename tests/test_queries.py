"""Jobs compared with reference SQL run by DuckDB on the same tables, and
label-based analyses recomputed in DuckDB from the parsed codebook."""

import math

import pytest

from wavelore import jobs
from wavelore.operators import profiling, variables, weighted
from wavelore.sources import manifest


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


SQL_CASES = [
    ("respondents_by_year", jobs.respondents_by_year, weighted.RESPONDENTS_BY_YEAR_SQL),
    ("weighted_estimates", jobs.weighted_estimates, weighted.WEIGHTED_ESTIMATES_SQL),
    ("weighted_mean_by_year", jobs.weighted_mean_by_year, weighted.WEIGHTED_MEAN_BY_YEAR_SQL),
    ("weighted_population_by_state", jobs.weighted_population_by_state, weighted.WEIGHTED_POPULATION_BY_STATE_SQL),
    ("design_summary", jobs.design_summary, weighted.DESIGN_SUMMARY_SQL),
    ("validate_row_counts", jobs.validate_row_counts, profiling.VALIDATE_ROW_COUNTS_SQL),
    ("resent_records", jobs.resent_records, profiling.RESENT_RECORDS_SQL),
    ("code_key", jobs.code_key, profiling.CODE_KEY_SQL),
    ("xport_variables", jobs.xport_variables, variables.XPORT_VARIABLES_SQL),
    ("variable_availability", jobs.variable_availability, variables.VARIABLE_AVAILABILITY_SQL),
    ("schema_drift", jobs.schema_drift, variables.SCHEMA_DRIFT_SQL),
    ("select_years", jobs.select_years, manifest.SELECT_YEARS_SQL),
    ("label_source_per_year", jobs.label_source_per_year, manifest.LABEL_SOURCE_PER_YEAR_SQL),
    ("available_years", jobs.available_years, manifest.AVAILABLE_YEARS_SQL),
    ("late_interviews", jobs.late_interviews, profiling.LATE_INTERVIEWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, duck, name, job, sql):
    got = _rows(job(spark, sf001).collect())
    want = _rows(duck.sql(sql).fetchall())
    assert got == want


@pytest.fixture(scope="module")
def labelled_duck(duck, survey001):
    """DuckDB views with the codebook parsed by the jobs, and labels joined
    by plain SQL: bind by name (or S-prefixed for names starting with '_'),
    null sentinel codes, look up the code key."""
    cb = survey001.codebook.toPandas()
    duck.register("cb", cb)
    duck.sql("""
        CREATE OR REPLACE VIEW stacked AS
        SELECT file_year, _PROV, HLTHRATE, _AGECAT FROM (
            SELECT file_year, _PROV, HLTHRATE, NULL::DOUBLE AS _AGECAT FROM early_waves
            UNION ALL SELECT file_year, _PROV, HLTHRATE, _AGECAT FROM mid_waves
            UNION ALL SELECT file_year, _PROV, HLTHRATE, _AGECAT FROM dual_waves)
    """)
    duck.sql("""
        CREATE OR REPLACE VIEW bound AS
        SELECT DISTINCT fv.year, upper(fv.var) AS var,
               coalesce(s.format, p.format) AS format
        FROM file_variables fv
        LEFT JOIN (SELECT DISTINCT year, format FROM cb) s ON s.year = fv.year AND s.format = upper(fv.var)
        LEFT JOIN (SELECT DISTINCT year, format FROM cb) p
               ON p.year = fv.year AND upper(fv.var) LIKE '\\_%' ESCAPE '\\' AND p.format = 'S' || substr(upper(fv.var), 2)
    """)

    def lbl(col):
        return f"""(SELECT CASE WHEN upper(c.value) IN ('7','77','777','7777','77777','9','99','999','9999','99999','BLANK')
                            THEN NULL ELSE c.label END
                   FROM bound b JOIN cb c ON c.year = b.year AND c.format = b.format
                   WHERE b.year = r.file_year AND b.var = '{col}'
                     AND c.value = CASE WHEN r.{col} IS NULL OR isnan(r.{col}) THEN 'BLANK'
                                        ELSE CAST(CAST(trunc(r.{col}) AS BIGINT) AS VARCHAR) END)"""

    duck.sql(f"""
        CREATE OR REPLACE TABLE labelled AS
        SELECT CAST(file_year AS SMALLINT) AS YEAR, {lbl('_PROV')} AS state, {lbl('HLTHRATE')} AS health,
               {lbl('_AGECAT')} AS age_group
        FROM stacked r
    """)
    return duck


def test_prevalence_top_k(spark, sf001, labelled_duck):
    want = labelled_duck.sql("""
        SELECT state, YEAR, floor((2000 * count(*) FILTER (WHERE health IN ('Fair', 'Poor')) + count(*))
                                  / (2 * count(*))) / 10 AS pct
        FROM labelled WHERE health IS NOT NULL GROUP BY 1, 2
        ORDER BY pct DESC, YEAR, state NULLS LAST LIMIT 20
    """).fetchall()
    got = [tuple(r) for r in jobs.prevalence_top_k(spark, sf001).collect()]
    assert [(_norm(a), b, _norm(c)) for a, b, c in got] == [(_norm(a), b, _norm(c)) for a, b, c in want]


def test_prevalence_trend_and_frequency(spark, sf001, labelled_duck):
    trend = labelled_duck.sql("""
        SELECT YEAR, floor((2000 * count(*) FILTER (WHERE health IN ('Fair', 'Poor')) + count(*)) / (2 * count(*))) / 10
        FROM labelled WHERE health IS NOT NULL GROUP BY 1 ORDER BY 1
    """).fetchall()
    assert _rows(jobs.prevalence_trend(spark, sf001).collect()) == _rows(trend)
    years = {r[0] for r in trend}
    assert 1999 not in years and 2003 not in years
    freq = labelled_duck.sql("SELECT health, count(*) FROM labelled GROUP BY 1").fetchall()
    assert _rows(jobs.frequency(spark, sf001).collect()) == _rows(freq)


def test_respondents_by_state_and_age_groups(spark, sf001, labelled_duck):
    by_state = labelled_duck.sql("SELECT state, YEAR, count(*) FROM labelled GROUP BY 1, 2").fetchall()
    assert _rows(jobs.respondents_by_state_year(spark, sf001).collect()) == _rows(by_state)
    ages = labelled_duck.sql("""
        SELECT YEAR, age_group, count(*),
               floor((2000 * count(*) FILTER (WHERE health IN ('Fair', 'Poor')) + count(*)) / (2 * count(*))) / 10
        FROM labelled WHERE health IS NOT NULL GROUP BY 1, 2
    """).fetchall()
    assert _rows(jobs.prevalence_by_age_group(spark, sf001).collect()) == _rows(ages)


def test_weighted_prevalence_by_state(spark, sf001, labelled_duck):
    want = labelled_duck.sql("""
        WITH r AS (
            SELECT file_year, _PROV, HLTHRATE, _LANDWT AS w FROM early_waves
            UNION ALL SELECT file_year, _PROV, HLTHRATE, _LANDWT FROM mid_waves
            UNION ALL SELECT file_year, _PROV, HLTHRATE, _DUALWT FROM dual_waves),
        s AS (SELECT DISTINCT YEAR, state FROM labelled)
        SELECT CAST(_PROV AS INTEGER), CAST(file_year AS SMALLINT), count(*),
               100.0 * sum(CASE WHEN HLTHRATE IN (4, 5) THEN w ELSE 0 END) / sum(w)
        FROM r WHERE HLTHRATE IN (1, 2, 3, 4, 5) GROUP BY 1, 2
    """).fetchall()
    got = [(r["province"], r["YEAR"], r["n"], r["pct"]) for r in jobs.weighted_prevalence_by_state(spark, sf001).collect()]
    assert _rows(got) == _rows(want)


def test_weight_quantiles_rank_bound(spark, sf001, duck):
    got = {r["YEAR"]: r for r in jobs.weight_quantiles(spark, sf001).collect()}
    weights = duck.sql("""
        SELECT file_year, _LANDWT FROM early_waves UNION ALL SELECT file_year, _LANDWT FROM mid_waves
        UNION ALL SELECT file_year, _DUALWT FROM dual_waves
    """).fetchall()
    per_year = {}
    for y, w in weights:
        per_year.setdefault(y, []).append(w)
    for y, ws in per_year.items():
        ws.sort()
        n = len(ws)
        for q, value in ((0.25, got[y]["q1"]), (0.5, got[y]["median"]), (0.75, got[y]["q3"])):
            assert value in ws
            lo, hi = ws.index(value), n - 1 - ws[::-1].index(value)
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi else n) <= 0.01 * n + 1


def test_approx_cardinality_within_five_percent(spark, sf001, duck, survey001):
    got = {(r["YEAR"], r["var"]): r["distinct_values"] for r in jobs.approx_column_cardinality(spark, sf001).collect()}
    for year, var in [(2016, "CASEID"), (2016, "HLTHRATE"), (1995, "WTKG"), (2005, "_PSU"), (1999, "CTYCODE")]:
        table = "dual_waves" if year >= 2011 else "mid_waves" if year >= 2000 else "early_waves"
        exact = duck.sql(f"SELECT count(DISTINCT {var}) FROM {table} WHERE file_year = {year}").fetchall()[0][0]
        assert abs(got[(year, var)] - exact) <= 0.05 * exact


def test_type_conflicts(spark, sf001):
    rows = jobs.type_conflicts(spark, sf001).collect()
    assert [r["var"] for r in rows] == ["CTYCODE"]
    assert list(rows[0]["text_years"]) == list(range(1993, 2000))
    assert list(rows[0]["numeric_years"]) == list(range(2000, 2025))


def test_coverage_and_unmatched_agree_with_long_form(spark, sf001, survey001):
    from pyspark.sql import functions as F

    from wavelore.functions.codes import SENTINEL_CODES, code_key

    long = jobs.label_columns(spark, sf001)
    want_cov = long.groupBy(F.col("file_year").alias("YEAR"), "var").agg(
        F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled")
    )
    assert _rows(jobs.label_coverage(spark, sf001).collect()) == _rows(want_cov.collect())

    keys = long.withColumn("code", code_key("value"))
    bound = survey001.bindings.where(F.col("format").isNotNull())
    known = survey001.codebook.select("year", "format", F.col("value").alias("code"))
    missing = (
        keys.join(bound, (keys.file_year == bound.year) & (keys.var == bound.var))
        .drop(bound.var)
        .join(known, ["year", "format", "code"], "left_anti")
        .where(~F.upper("code").isin(list(SENTINEL_CODES)))
        .groupBy(F.col("file_year").alias("YEAR"), "var", "code")
        .count()
    )
    assert _rows(jobs.unmatched_codes(spark, sf001).collect()) == _rows(missing.collect())


def test_weighted_frequency_by_year(spark, sf001, duck):
    got = jobs.weighted_frequency_by_year(spark, sf001).collect()
    counts = {(r["YEAR"], r["label"]): r["n"] for r in jobs.frequency_by_year(spark, sf001).collect()}
    assert {(r["YEAR"], r["label"]): r["n"] for r in got} == counts
    totals = {}
    for r in got:
        totals[r["YEAR"]] = totals.get(r["YEAR"], 0.0) + r["share"]
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())
    weights = dict(duck.sql("""
        SELECT file_year, sum(w) FROM (
            SELECT file_year, _LANDWT AS w FROM early_waves UNION ALL SELECT file_year, _LANDWT FROM mid_waves
            UNION ALL SELECT file_year, _DUALWT FROM dual_waves) GROUP BY 1
    """).fetchall())
    per_year = {}
    for r in got:
        per_year[r["YEAR"]] = per_year.get(r["YEAR"], 0.0) + r["weighted_total"]
    assert all(abs(per_year[y] - weights[y]) <= 1e-6 * weights[y] for y in weights)
