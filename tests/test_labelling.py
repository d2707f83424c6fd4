"""Labelling, conforming and stacking years.

The survey built here (programs, variables and respondent rows) is made up
for these tests.
"""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wavelore.operators.labelling import label_columns, unify_waves, wave_year
from wavelore.operators.raw import wave_scan_raw
from wavelore.survey import Survey, SurveyTables

FORMATS_2000 = b"""PROC FORMAT;
  VALUE SPROV 1 = 'North' 7 = 'Seven' ;
  VALUE HLTH 1 = 'Good' 2 = 'Bad' 9 = 'Refused' 65-99 = 'Old' ;
  VALUE CODE 1 = 'One' ;
RUN;"""
SASOUT_1995 = b"LABEL HLTH = 'Health'; /* 1 = 'GOOD' 2 = 'BAD' */\n"


def make_tables(spark, rows_new=None, rows_old=None):
    manifest = spark.createDataFrame(
        [(2000, "format_sas", "/x/2000/FMT.sas", None, None), (2000, "xpt_zip", "/x/2000/D.zip", 5, None),
         (1995, "sasout_sas", "/x/1995/OUT.SAS", None, None), (1995, "xpt_zip", "/x/1995/D.zip", None, None)],
        "year smallint, kind string, url_path string, records bigint, notes string",
    )
    documents = spark.createDataFrame(
        [(2000, "format_sas", "raw/2000/FMT.sas", bytearray(FORMATS_2000)),
         (1995, "sasout_sas", "raw/1995/OUT.SAS", bytearray(SASOUT_1995))],
        "year smallint, kind string, path string, content binary",
    )
    archives = spark.createDataFrame([], "year smallint, kind string, archive string, member string, member_bytes bigint, content binary")
    variables = spark.createDataFrame(
        [(2000, 1, "_PROV", "P"), (2000, 2, "HLTH", "H"), (2000, 3, "NOTE", "N"), (2000, 4, "CODE", "C"),
         (1995, 1, "hlth", "H"), (1995, 2, "NOTE", "N"), (1995, 3, "CODE", "C")],
        "year smallint, ordinal int, var string, label string",
    )
    new = spark.createDataFrame(
        rows_new if rows_new is not None else [
            (2000, 1.0, 2.9, "a", 1.0), (2000, 1.0, 2.9, "a", 1.0), (2000, 7.0, float("nan"), None, None),
            (2000, None, 9.0, "b", 1.0), (2000, 1.0, 70.0, "c", 2.0)],
        "file_year smallint, _PROV double, HLTH double, NOTE string, CODE double",
    )
    old = spark.createDataFrame(
        rows_old if rows_old is not None else [(1995, None, 1.0, "x", "1"), (1995, None, 2.0, None, "01")],
        "file_year smallint, _PROV double, HLTH double, NOTE string, CODE string",
    )
    return SurveyTables(manifest, documents, archives, variables, {"old": old, "new": new})


@pytest.fixture(scope="module")
def survey(spark):
    return Survey(spark, make_tables(spark))


def test_year_shape_and_labels(survey):
    df = wave_year(survey, 2000)
    assert df.columns == ["YEAR", "_PROV", "_PROV_lbl", "HLTH", "HLTH_lbl", "NOTE", "CODE", "CODE_lbl"]
    rows = [r.asDict() for r in df.orderBy(F.col("HLTH").asc_nulls_first(), "NOTE").collect()]
    assert len(rows) == 5
    by_note = {r["NOTE"]: r for r in rows}
    assert by_note["a"]["_PROV_lbl"] == "North" and by_note["a"]["HLTH_lbl"] == "Bad"
    assert math.isclose(by_note["a"]["HLTH"], 2.9, rel_tol=1e-6)
    assert by_note["b"]["HLTH_lbl"] is None  # 9 is a sentinel code
    assert by_note["b"]["_PROV_lbl"] is None  # NULL province: key BLANK
    assert by_note["c"]["HLTH_lbl"] is None  # range keys never match
    blank = by_note[None]
    assert blank["HLTH"] is None and blank["HLTH_lbl"] is None  # NaN becomes NULL
    assert blank["_PROV_lbl"] is None  # province 7 loses its name


def test_year_types(survey):
    types = dict(wave_year(survey, 2000).dtypes)
    assert types["YEAR"] == "smallint" and types["_PROV"] == "float" and types["NOTE"] == "string"
    old = dict(wave_year(survey, 1995).dtypes)
    assert old["CODE"] == "string" and "CODE_lbl" not in old and "HLTH_lbl" in old


def test_sasout_year_labels(survey):
    got = {r["HLTH"]: r["HLTH_lbl"] for r in wave_year(survey, 1995).collect()}
    assert got == {1.0: "GOOD", 2.0: "BAD"}


def test_unified_order_nulls_and_conflicts(survey):
    df = unify_waves(survey)
    assert df.columns == ["YEAR", "_PROV", "_PROV_lbl", "HLTH", "HLTH_lbl", "NOTE", "CODE", "CODE_lbl"]
    assert dict(df.dtypes)["CODE"] == "string"
    rows = df.collect()
    assert len(rows) == 7
    codes = sorted((r["YEAR"], r["CODE"]) for r in rows if r["CODE"] is not None)
    assert codes == [(1995, "01"), (1995, "1"), (2000, "1.0"), (2000, "1.0"), (2000, "1.0"), (2000, "2.0")]
    assert all(r["CODE_lbl"] is None for r in rows if r["YEAR"] == 1995)
    assert all(r["_PROV"] is None for r in rows if r["YEAR"] == 1995)


def test_shuffle_join_path_matches_broadcast(spark, survey):
    cols = ["YEAR", "_PROV_lbl", "HLTH_lbl", "CODE_lbl"]
    a = sorted(repr(tuple(r)) for r in unify_waves(survey, cols).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = unify_waves(survey, cols)
        assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
        b = sorted(repr(tuple(r)) for r in joined.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert a == b


def test_year_in_two_tables_keeps_all_rows(spark):
    tables = make_tables(spark)
    tables.waves["late"] = spark.createDataFrame([(2000, 1.0, "z", "2")], "file_year smallint, HLTH double, NOTE string, CODE string")
    survey = Survey(spark, tables)
    rows = {r["NOTE"]: r for r in wave_year(survey, 2000).collect()}
    assert wave_year(survey, 2000).count() == unify_waves(survey).where("YEAR = 2000").count() == 6
    assert rows["z"]["HLTH_lbl"] == "Good" and rows["z"]["_PROV"] is None
    assert (rows["z"]["CODE"], rows["c"]["CODE"]) == ("2", "2.0")
    assert sorted(r["CODE"] or "" for r in wave_scan_raw(survey, 2000).collect()) == ["", "1.0", "1.0", "1.0", "2", "2.0"]


def test_large_numbers_in_text_have_no_exponent(spark):
    rows = [(2000, 1.0, 1.0, "a", 15_000_000.0), (2000, 1.0, 1.0, "b", 0.0001)]
    codes = {r["NOTE"]: r["CODE"] for r in unify_waves(Survey(spark, make_tables(spark, rows_new=rows))).where("YEAR = 2000").collect()}
    assert codes == {"a": "15000000.0", "b": "0.0001"}


def test_long_code_lists_find_every_code(spark):
    tables = make_tables(spark, rows_new=[(2000, 1.0, 1.0, "n", float(code)) for code in range(1, 401)])
    program = "PROC FORMAT; VALUE CODE " + " ".join(f"{code} = 'L{code}'" for code in range(1, 401)) + " ; RUN;"
    tables.documents = tables.documents.where("year <> 2000").unionByName(
        spark.createDataFrame([(2000, "format_sas", "raw/2000/FMT.sas", bytearray(program.encode()))], tables.documents.schema)
    )
    labels = {int(r["CODE"]): r["CODE_lbl"] for r in wave_year(Survey(spark, tables), 2000).collect()}
    sentinels = {7, 77, 9, 99}
    assert labels == {code: None if code in sentinels else f"L{code}" for code in range(1, 401)}


def test_codes_of_any_length_and_blanks_find_their_labels(spark):
    cells = [0.0, -0.5, 1.9, 99.9, 100.0, -3.0, 12345678901.0, 2.0, 50.0, 1e30, None, float("nan"), float("inf"), float("-inf")]
    tables = make_tables(spark, rows_new=[(2000, 1.0, 1.0, str(i), cell) for i, cell in enumerate(cells)])
    program = "PROC FORMAT; VALUE CODE 0 = 'zero' 1 = 'one' 99 = 'last' 100 = 'next' -3 = 'minus' 12345678901 = 'long' 'BLANK' = 'none' ; RUN;"
    tables.documents = tables.documents.where("year <> 2000").unionByName(
        spark.createDataFrame([(2000, "format_sas", "raw/2000/FMT.sas", bytearray(program.encode()))], tables.documents.schema)
    )
    survey = Survey(spark, tables, exempt_formats=("CODE",))
    labels = {int(r["NOTE"]): r["CODE_lbl"] for r in wave_year(survey, 2000).collect()}
    assert [labels[i] for i in range(len(cells))] == [
        "zero", "zero", "one", "last", "next", "minus", "long", None, None, None, "none", "none", "none", "none",
    ]


def test_label_columns_long_form(survey):
    long = label_columns(survey).collect()
    # 2000: 5 rows x 3 bound variables; 1995: 2 rows x 1 bound variable
    assert len(long) == 5 * 3 + 2 * 1
    assert {r["var"] for r in long if r["file_year"] == 1995} == {"HLTH"}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.sampled_from([1.0, 7.0, 2.5, float("nan")])),
            st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 120)),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_labelling_keeps_rows_and_values(spark, rows):
    new = [(2000, p, h, "n", 1.0) for p, h in rows]
    survey = Survey(spark, make_tables(spark, rows_new=new))
    out = wave_year(survey, 2000).collect()
    assert len(out) == len(rows)
    raw = sorted((-1e9 if h is None or math.isnan(h) else round(h, 3)) for _, h in rows)
    got = sorted((-1e9 if r["HLTH"] is None else round(r["HLTH"], 3)) for r in out)
    assert raw == got
