"""PROC FORMAT programs.  The programs below are made up for these tests."""

from pyspark.sql import functions as F

from wavelore.operators.formats import expand_code_specs, format_labels
from wavelore.sources.documents import documents_of_kind
from wavelore.sources.tables import read_table


def _parse(spark, *texts):
    docs = spark.createDataFrame([(2000, f"p{i}", t) for i, t in enumerate(texts)], "year smallint, path string, text string")
    rows = format_labels(docs).collect()
    return {(r["path"], r["format"], r["value"]): r["label"] for r in rows}


def test_blocks_names_and_quotes(spark):
    text = """proc format;
      value $phone '1' = 'Landline' '2' = "Cell";
      VALUE sex 1 = "Male" 2 = 'Female';
    run;"""
    got = _parse(spark, text)
    assert got == {
        ("p0", "PHONE", "1"): "Landline",
        ("p0", "PHONE", "2"): "Cell",
        ("p0", "SEX", "1"): "Male",
        ("p0", "SEX", "2"): "Female",
    }


def test_ranges_lists_other_and_padded_keys(spark):
    text = """VALUE AGE 18-20 = 'Young' 65-99 = 'Old' 7,77 = 'Unsure' '01' = 'Padded' other = 'Rest' ;"""
    got = _parse(spark, text)
    assert got[("p0", "AGE", "18")] == "Young" and got[("p0", "AGE", "20")] == "Young"
    assert got[("p0", "AGE", "65-99")] == "Old"
    assert got[("p0", "AGE", "7")] == "Unsure" and got[("p0", "AGE", "77")] == "Unsure"
    assert got[("p0", "AGE", "01")] == "Padded"
    assert got[("p0", "AGE", "other")] == "Rest"


def test_last_pair_wins_and_later_block_replaces(spark):
    text = """VALUE A 1 = 'one' 1 = 'uno' 2 = 'two';
    VALUE A 3 = 'three';
    VALUE A ;
    VALUE B 1 = '  spaced  ' 2 = '';"""
    got = _parse(spark, text)
    assert got == {("p0", "A", "3"): "three", ("p0", "B", "1"): "spaced", ("p0", "B", "2"): ""}


def test_keyword_inside_label_ends_block(spark):
    text = """VALUE Q 1 = 'Yes' 2 = 'Best value here' 3 = 'No' ; RUN;"""
    got = _parse(spark, text)
    assert ("p0", "Q", "1") in got
    assert ("p0", "Q", "3") not in got


def test_documents_do_not_interfere(spark):
    got = _parse(spark, "VALUE A 1 = 'x';", "VALUE A 2 = 'y';")
    assert got == {("p0", "A", "1"): "x", ("p1", "A", "2"): "y"}


def test_empty_text_gives_nothing(spark):
    assert _parse(spark, "", "no formats here") == {}


def test_expand_code_specs_law(spark):
    text = "VALUE A 1-30 = 'a' 1-20 = 'b' 5-5 = 'c' -2--1 = 'd' 1,2 = 'e';"
    docs = spark.createDataFrame([(2000, "p", text)], "year smallint, path string, text string")
    rows = expand_code_specs(docs).collect()
    per_spec = {}
    for r in rows:
        per_spec.setdefault(r["spec"], set()).add(r["value"])
    assert per_spec["1-30"] == {"1-30"}
    assert len(per_spec["1-20"]) == 20
    assert per_spec["5-5"] == {"5-5"}
    assert per_spec["-2--1"] == {"-2", "-1"}
    assert per_spec["1,2"] == {"1", "2"}



def test_health_format_under_other_name_and_value_in_label(spark, sf001):
    docs = documents_of_kind(read_table(spark, sf001, "codebook_docs"), ["format_sas"])
    labels = format_labels(docs).where(F.col("year") == 2003).select("format").distinct().collect()
    assert "HLTHRATE" not in {r["format"] for r in labels}
