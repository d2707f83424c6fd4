"""Layout pages.  The pages below are made up for these tests."""

import pytest

from wavelore.operators.layout import layout_status, layout_table
from wavelore.sources.documents import documents_of_kind
from wavelore.sources.tables import read_table

MENU = "<table><tr><td><a href='/'>Home</a></td></tr></table>"


def _page(header, rows):
    head = "".join(f"<th>{h}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td> {c} </td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body>{MENU}<table><tr>{head}</tr>{body}</table></body></html>"


def _rows(spark, *pages, fail=True):
    docs = spark.createDataFrame(
        [(2000 + i, f"p{i}", t) for i, t in enumerate(pages)], "year smallint, path string, text string"
    )
    return [r.asDict() for r in layout_table(docs, fail_on_malformed=fail).orderBy("year", "ordinal").collect()]


def test_named_headers_any_order(spark):
    page = _page(
        ["Starting Column", "Variable Name", "Field Length", "Label", "Section Name"],
        [["1", "_prov", "2", "Province", "Ids"], ["3", "HLTH", "1", "Self-rated <b>general</b>\n health", ""]],
    )
    got = _rows(spark, page)
    assert got == [
        {"year": 2000, "ordinal": 1, "var": "_PROV", "start": 1, "length": 2, "label": "Province", "section": "Ids"},
        {"year": 2000, "ordinal": 2, "var": "HLTH", "start": 3, "length": 1,
         "label": "Self-rated general health", "section": None},
    ]


def test_positional_fallback(spark):
    page = _page(["Col A", "Col B", "Col C", "Col D", "Col E"], [["AGE", "Age", "Demo", "10", "2"]])
    got = _rows(spark, page)
    assert got[0]["var"] == "AGE" and got[0]["start"] == 10 and got[0]["length"] == 2
    assert got[0]["label"] == "Age" and got[0]["section"] == "Demo"
    three = _page(["a", "b", "c"], [["X1", "4", "5"]])
    assert _rows(spark, three)[0] == {"year": 2000, "ordinal": 1, "var": "X1", "start": 4, "length": 5,
                                      "label": None, "section": None}


def test_bad_rows_dropped_and_commas_allowed(spark):
    page = _page(
        ["Variable", "Start", "Length"],
        [["", "1", "1"], ["BLANK FLD", "2", "1"], ["2NDREC", "3", "1"], ["OK", "N/A", "1"],
         ["PAD", "1,234", ""], ["GOOD", "1,234", "2"], ["ONE"]],
    )
    got = _rows(spark, page)
    assert [(r["var"], r["start"], r["ordinal"]) for r in got] == [("GOOD", 1234, 1)]


def test_largest_table_first_on_ties(spark):
    small = "<table><tr><th>variable</th><th>start</th><th>length</th></tr><tr><td>A</td><td>1</td><td>1</td></tr></table>"
    big = "<table><tr><th>variable</th><th>start</th><th>length</th></tr>" + "".join(
        f"<tr><td>B{i}</td><td>{i}</td><td>1</td></tr>" for i in range(3)) + "</table>"
    assert [r["var"] for r in _rows(spark, small + big)] == ["B0", "B1", "B2"]
    assert [r["var"] for r in _rows(spark, small + small.replace(">A<", ">C<"))] == ["A"]


def test_malformed_pages(spark):
    docs = spark.createDataFrame(
        [(2000, "none", "<p>no tables</p>"), (2001, "empty", "<table></table>"), (2002, "fine", _page(["variable", "start", "length"], [["A", "1", "1"]]))],
        "year smallint, path string, text string",
    )
    status = {r["path"]: r["error"] for r in layout_status(docs).collect()}
    assert status == {"none": "no table", "empty": "no row", "fine": None}
    with pytest.raises(Exception, match="none|empty"):
        layout_table(docs).collect()
    assert [r["var"] for r in layout_table(docs, fail_on_malformed=False).collect()] == ["A"]
