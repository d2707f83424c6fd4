"""Variables, codes and bindings on small made-up dictionaries."""

from pyspark.sql import functions as F

from test_labelling import make_tables
from wavelore.operators.binding import Override, binding_gaps, resolve_formats
from wavelore.operators.codebook import value_labels
from wavelore.operators.harmonized import harmonized_survey
from wavelore.operators.profiling import code_range_coverage, codebook_report, describe_codes, label_drift
from wavelore.operators.variables import (
    backfill_variable_labels,
    describe_variable,
    rename_candidates,
    search_variables,
    variable_labels,
    variable_labels_with_headers,
    xport_variables,
)
from wavelore.survey import Survey

LAYOUT = "year smallint, ordinal int, var string, start int, length int, label string, section string"
HEADERS = "year smallint, ordinal int, var string, label string"


def tuples(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_descriptions_are_filled_but_never_replaced_or_added(spark):
    layout = spark.createDataFrame([(2000, 1, "A", 1, 1, "kept", "S"), (2000, 2, "B", 2, 1, None, None), (2000, 3, "A", 3, 1, "later", None)], LAYOUT)
    headers = xport_variables(
        spark.createDataFrame([(2000, 1, "a", "HEADER A"), (2000, 2, "b", "HEADER B"), (2000, 3, "C", "HEADER C"), (2001, 1, "B", "X"), (2000, 4, "D", " ")], HEADERS)
    )
    filled = backfill_variable_labels(layout, headers)
    assert tuples(filled.select("ordinal", "var", "label")) == [(1, "A", "kept"), (2, "B", "HEADER B"), (3, "A", "later")]
    manifest = spark.createDataFrame([(2000,)], "year smallint")
    labels = variable_labels(manifest, filled)
    assert tuples(labels) == [("A", 2000, "later", None), ("B", 2000, "HEADER B", None)]
    assert variable_labels(manifest.where("false"), filled).count() == 0
    everything = variable_labels_with_headers(labels, headers)
    assert tuples(everything.select("var", "year", "label")) == [("A", 2000, "later"), ("B", 2000, "HEADER B"), ("B", 2001, "X"), ("C", 2000, "HEADER C")]
    assert tuples(describe_variable(everything, "B")) == [("B", 2000, "HEADER B", None), ("B", 2001, "X", None)]
    assert tuples(search_variables(everything, "header")) == [("B", "HEADER B"), ("C", "HEADER C")]
    assert search_variables(everything, "h%").count() == 0


def test_codes_are_listed_in_numeric_order_and_drift_is_found(spark):
    rows = [(2000, "F", v, label) for v, label in (("10", "ten"), ("9", "Refused"), ("-1", "minus"), ("65-99", "old"), ("OTHER", "o"), ("01", "padded"))]
    rows += [(2001, "F", "10", "TEN"), (2001, "F", "9", "Refused"), (2003, "F", "10", None), (1999, "F", "9", "x")]
    codebook = spark.createDataFrame(rows, "year smallint, format string, value string, label string")
    labels = value_labels(spark.createDataFrame([(2000,), (2001,), (2003,)], "year smallint"), codebook)
    assert ("F", 2000, "9", "Refused") in tuples(labels) and ("F", 1999, "9", "x") not in tuples(labels)
    assert [r["value"] for r in describe_codes(labels, "F", 2000).collect()] == ["-1", "9", "10", "01", "65-99", "OTHER"]
    assert tuples(label_drift(labels)) == [("F", "10", 2001, 2000, "ten", "TEN"), ("F", "10", 2003, 2001, "TEN", None)]


def test_overrides_beat_names_where_the_format_exists(spark):
    variables = spark.createDataFrame([(y, i, v, "") for y in (2000, 2001, 2002) for i, v in enumerate(["X", "_Y"])], HEADERS)
    formats = [(2000, "X"), (2000, "SY"), (2000, "Z"), (2001, "Z"), (2001, "W"), (2002, "X")]
    codebook = spark.createDataFrame([(y, f, "1", "one") for y, f in formats], "year smallint, format string, value string, label string")
    plain = resolve_formats(variables, codebook)
    assert tuples(plain) == [(2000, "X", "X"), (2000, "_Y", "SY"), (2001, "X", None), (2001, "_Y", None), (2002, "X", "X"), (2002, "_Y", None)]
    assert tuples(binding_gaps(plain)) == [("X", 2001), ("_Y", 2001), ("_Y", 2002)]
    bound = resolve_formats(variables, codebook, [Override("X", "Z"), Override("X", "W", 2001), Override("Q", "Z")])
    assert tuples(bound.where("var = 'X'")) == [(2000, "X", "Z"), (2001, "X", "W"), (2002, "X", "X")]


def test_codes_in_ranges(spark):
    program = b"""PROC FORMAT; VALUE HLTH 1 = 'Good' 1  - 30 = 'Days' 25-99 = 'Many' 90-50 = 'Reversed' -30--2 = 'Below' ; RUN;"""
    tables = make_tables(spark, rows_new=[(2000, 1.0, v, "", None) for v in (1.0, 28.9, 28.0, 70.0, -5.0, 0.0, None, 7.0)], rows_old=[])
    tables.documents = tables.documents.withColumn("content", F.when(F.col("year") == 2000, F.lit(program)).otherwise(F.col("content")))
    assert tuples(code_range_coverage(Survey(spark, tables))) == [
        (2000, "HLTH", "-5", "-30--2", "Below", 1),
        (2000, "HLTH", "1", "1  - 30", "Days", 1),
        (2000, "HLTH", "28", "1  - 30", "Days", 2),
        (2000, "HLTH", "28", "25-99", "Many", 2),
        (2000, "HLTH", "7", "1  - 30", "Days", 1),
        (2000, "HLTH", "70", "25-99", "Many", 1),
    ]


def test_every_row_counts_at_one_value(spark):
    program = b"""PROC FORMAT; VALUE HLTH 1 = 'Good' 9 = 'Refused' 1-50 = 'Days' 1-40 = 'Short' 30-60 = 'Late' 77 = 'Unused' other = 'Rest' ;
    VALUE SPROV 1 = 'North' ; RUN;"""
    values = (1.0, 1.5, 9.0, 35.0, 55.0, 99.0, None, float("nan"))
    tables = make_tables(spark, rows_new=[(2000, p, v, "", None) for p, v in zip([1.0, 1.0, 2.0, 2.0, None, None, None, None], values)], rows_old=[])
    tables.documents = tables.documents.withColumn("content", F.when(F.col("year") == 2000, F.lit(program)).otherwise(F.col("content")))
    tables.waves["new"] = tables.waves["new"].withColumn("_LANDWT", F.when(F.col("HLTH") == 9, 8.0).otherwise(1.0))
    descriptions = spark.createDataFrame([("HLTH", 2000, "Health")], "var string, year smallint, label string")
    rows = codebook_report(Survey(spark, tables), descriptions).where("YEAR = 2000").collect()
    found = {(r["var"], r["value"]): (r["label"], r["n"], r["pct"]) for r in rows}
    assert found == {
        ("HLTH", "1"): ("Good", 2, 25.0),
        ("HLTH", "9"): ("Refused", 1, 12.5),
        ("HLTH", "1-50"): ("Days", 0, 0.0),
        ("HLTH", "1-40"): ("Short", 1, 12.5),
        ("HLTH", "30-60"): ("Late", 1, 12.5),
        ("HLTH", "77"): ("Unused", 0, 0.0),
        ("HLTH", "other"): ("Rest", 3, 37.5),
        ("_PROV", "1"): ("North", 2, 25.0),
        ("_PROV", "2"): (None, 2, 25.0),
        ("_PROV", "BLANK"): (None, 4, 50.0),
    }
    assert {r["weighted_pct"] for r in rows if r["value"] == "9"} == {100 * 8 / 15}
    assert {(r["var"], r["description"]) for r in rows} == {("HLTH", "Health"), ("_PROV", None)}


def test_renamed_variables_share_words(spark):
    descriptions = {
        2000: [("OLD", "Ever told: DIABETES?"), ("KEPT", "told diabetes ever"), ("GONE", "income"), ("BLANK", " ."), ("TWO", "one two"), ("TWO", "three four")],
        2003: [("new", "diabetes, ever told (again)"), ("KEPT", "x"), ("NEW2", "ever asked told why"), ("BLANK2", ""), ("SUM", "four three two one")],
    }
    rows = [(y, i, v, text) for y, names in descriptions.items() for i, (v, text) in enumerate(names)]
    found = rename_candidates(spark.createDataFrame(rows, HEADERS))
    assert tuples(found) == [(2003, "OLD", "NEW", 0.75), (2003, "OLD", "NEW2", 0.4), (2003, "TWO", "SUM", 1.0)]
    assert tuples(rename_candidates(spark.createDataFrame(rows, HEADERS), 0.5)) == [(2003, "OLD", "NEW", 0.75), (2003, "TWO", "SUM", 1.0)]


def test_one_record_per_respondent(spark):
    tables = make_tables(spark)
    add = lambda rows, weight: rows.withColumns({"CASEID": F.col("file_year") * 10.0**9 + F.coalesce("HLTH", F.lit(0)), weight: F.lit(1.5)})
    waves = {"old": add(tables.waves["old"], "_LANDWT"), "new": add(tables.waves["new"].where("NOT isnan(HLTH)"), "_LANDWT")}
    tables.waves = waves
    concepts = {"province": ("_PROV",), "health": ("HLTH",), "absent": ("NOWHERE",)}
    plain = harmonized_survey(Survey(spark, tables), concepts)
    assert plain.columns == ["YEAR", "CASEID", "province", "province_label", "health", "health_label", "absent", "absent_label", "weight"]
    rows = {r["CASEID"]: tuple(r)[2:6] for r in plain.collect()}
    assert rows == {
        1995000000001: (None, None, 1, "GOOD"),
        1995000000002: (None, None, 2, "BAD"),
        2000000000002: (1, "NORTH", 2, "BAD"),
        2000000000009: (None, None, 9, None),
        2000000000070: (1, "NORTH", 70, None),
    }
    exempt = Survey(spark, tables).with_rules(exempt_formats=("HLTH",))
    assert {r["health_label"] for r in harmonized_survey(exempt, concepts).where("health = 9").collect()} == {"REFUSED"}


def test_2003_has_health_labels(spark, sf001):
    from wavelore import jobs

    rows = jobs.harmonized_survey(spark, sf001)
    years = rows.where("health_label IS NOT NULL").groupBy("YEAR").count().collect()
    assert 2003 in {r["YEAR"] for r in years}
    assert rows.count() == rows.select("CASEID").distinct().count()
    assert rows.where("province IN (7, 9) AND province_label IS NULL AND YEAR = 2016").count() == 0
