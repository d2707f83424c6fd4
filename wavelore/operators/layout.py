"""Variable layouts from HTML layout pages.

Tokenising HTML is the one step Spark has no function for, so a small
``html.parser`` handler runs per document inside ``mapInPandas``.  It returns
the rows of the page's layout table, the one with the most ``<tr>`` descendants
(the first on ties); a row is an array of cells, and a cell the list of its
trimmed text pieces.  Everything else is Spark, within the page's own row:

* the first row, lower-cased, is the header;
* each role takes the leftmost header containing one of its candidates, tried
  in order; if var, start or length stays unmatched, all roles go by
  position;
* a row is kept when it has two or more cells, an upper-cased name that is an
  identifier, and integer start and length (commas allowed).

A page without any table, or whose layout table has no row, is malformed:
``layout_table`` fails naming its path; ``layout_status`` reports it.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelore.functions.text import lenient_int
from wavelore.workers import send_by_value

send_by_value(__name__)

# Header candidates per role, tried in this order.
ROLE_CANDIDATES: dict[str, tuple[str, ...]] = {
    "var": ("variable name", "variable", "var name", "varname", "name"),
    "label": ("variable label", "label", "description"),
    "section": ("section", "questionnaire section"),
    "start": ("start", "starting position", "position"),
    "length": ("length", "field length", "len"),
}

# Column positions (1-based) by header count when headers are not meaningful:
# five or more columns, four, three, fewer.
POSITIONAL_ROLES: dict[str, tuple[int | None, ...]] = {
    "var": (1, 1, 1, 1),
    "label": (2, 2, None, None),
    "section": (3, None, None, None),
    "start": (4, 3, 2, 2),
    "length": (5, 4, 3, None),
}

VAR_NAME_PATTERN = r"^[A-Z_][A-Z0-9_]*$"

PAGE_SCHEMA = "year smallint, path string, tables int, rows array<array<array<string>>>"


class _TableCells(HTMLParser):
    """Collects, for every table, its descendant rows; for every row, its
    descendant cells; for every cell, its descendant text pieces."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[list[str]]]] = []
        self._open: list[tuple[str, list]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows: list = []
            self.tables.append(rows)
            self._open.append((tag, rows))
        elif tag == "tr":
            row: list = []
            for t, obj in self._open:
                if t == "table":
                    obj.append(row)
            self._open.append((tag, row))
        elif tag in ("td", "th"):
            cell: list = []
            for t, obj in self._open:
                if t == "tr":
                    obj.append(cell)
            self._open.append((tag, cell))

    def handle_endtag(self, tag):
        if any(t == tag for t, _ in self._open):
            while self._open:
                t, _ = self._open.pop()
                if t == tag:
                    break

    def handle_data(self, data):
        piece = data.strip()
        if piece:
            for t, obj in self._open:
                if t in ("td", "th"):
                    obj.append(piece)


def _page_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text in batch["text"]:
            parser = _TableCells()
            parser.feed(text or "")
            parser.close()
            found.append(parser.tables)
        yield pd.DataFrame(
            {
                "year": batch["year"],
                "path": batch["path"],
                "tables": [len(tables) for tables in found],
                "rows": [max(tables, key=len, default=[]) for tables in found],
            }
        )


def page_tables(pages: DataFrame) -> DataFrame:
    """The layout table of every page: ``year, path, tables, rows, error``;
    ``error`` names what is malformed (no table, or no row in the layout table)
    and is NULL for a usable page."""
    found = pages.select(F.col("year").cast("smallint").alias("year"), "path", "text").mapInPandas(_page_tables, PAGE_SCHEMA)
    error = F.when(F.col("tables") == 0, "no table").when(F.size("rows") == 0, "no row")
    return found.withColumn("error", error)


def layout_status(pages: DataFrame) -> DataFrame:
    """Per page: ``path, error`` (see ``page_tables``)."""
    return page_tables(pages).select("path", "error")


def _role_position(headers: Column, candidates: tuple[str, ...]) -> Column:
    found = [
        F.nullif(F.array_position(F.transform(headers, lambda h: h.contains(c)), F.lit(True)), F.lit(0))
        for c in candidates
    ]
    return F.coalesce(*found)


def _positional(n: Column, role: str) -> Column:
    five, four, three, fewer = POSITIONAL_ROLES[role]

    def lit(v):
        return F.lit(v).cast("int")

    return F.when(n >= 5, lit(five)).when(n == 4, lit(four)).when(n == 3, lit(three)).otherwise(lit(fewer))


def _cell_text(cells: Column, pos: Column) -> Column:
    """Text of the cell at 1-based ``pos``: pieces joined by one space; empty
    when the position is missing or past the row's end."""
    got = F.when(pos.isNotNull() & (pos <= F.size(cells)), F.array_join(F.get(cells, pos - 1), " "))
    return F.coalesce(got, F.lit(""))


def layout_table(pages: DataFrame, fail_on_malformed: bool = True, keep_path: bool = False) -> DataFrame:
    """Layouts of all pages: ``year, ordinal, var, start, length, label,
    section`` (``ordinal`` is 1-based among kept rows of a page), led by
    ``path`` when ``keep_path``.

    ``pages`` holds ``year, path, text``.  A malformed page fails the job
    naming its path, unless ``fail_on_malformed`` is False, in which case it
    just gives no rows.
    """
    found = page_tables(pages)
    if fail_on_malformed:
        message = F.concat("error", F.lit(" in layout page "), "path")
        found = found.withColumn(
            "rows", F.when(F.col("error").isNull(), F.col("rows")).otherwise(F.raise_error(message).cast("array<array<array<string>>>"))
        )
    headers = F.transform(F.get("rows", F.lit(0)), lambda c: F.lower(F.array_join(c, "")))
    found = found.where(F.size("rows") > 1).withColumn("headers", headers)
    n = F.size("headers")
    named = {role: _role_position(F.col("headers"), cands) for role, cands in ROLE_CANDIDATES.items()}
    by_name = named["var"].isNotNull() & named["start"].isNotNull() & named["length"].isNotNull()
    found = found.withColumns({f"{r}_pos": F.when(by_name, named[r]).otherwise(_positional(n, r)) for r in ROLE_CANDIDATES})

    def entry(cells: Column) -> Column:
        def text(role: str) -> Column:
            return _cell_text(cells, F.col(f"{role}_pos"))

        return F.struct(
            F.upper(text("var")).alias("var"),
            lenient_int(text("start")).alias("start"),
            lenient_int(text("length")).alias("length"),
            F.nullif(text("label"), F.lit("")).alias("label"),
            F.nullif(text("section"), F.lit("")).alias("section"),
            F.size(cells).alias("cells"),
        )

    def usable(e: Column) -> Column:
        named = (e["cells"] >= 2) & e["var"].rlike(VAR_NAME_PATTERN)
        return named & e["start"].isNotNull() & e["length"].isNotNull()

    entries = F.filter(F.transform(F.slice("rows", 2, F.size("rows")), entry), usable)
    lead = ["path"] if keep_path else []
    return found.select("path", "year", F.posexplode(entries).alias("place", "entry")).select(
        *lead, "year", (F.col("place") + 1).alias("ordinal"), "entry.var", "entry.start", "entry.length", "entry.label", "entry.section"
    )
