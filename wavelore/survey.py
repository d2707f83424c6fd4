"""A survey: its input tables plus the small metadata every job needs.

Jobs on respondent rows need a little driver-side knowledge to *write* their
plan: which variables each year has (in file order), which of them are bound
to a codebook format, and each table's column types.  That metadata is a
schema, sized by years times variables, never by respondents; it is computed
by Spark jobs over the codebook and variable tables and collected once.
Respondent rows never pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelore.functions.codes import SENTINEL_CODES
from wavelore.operators.binding import Override, file_variable_names, resolve_formats
from wavelore.operators.codebook import null_sentinels, year_codebook
from wavelore.sources import tables as tb


@dataclass
class SurveyTables:
    """The input tables of a survey.

    ``delivered`` names the wave tables that hold each year's rows where that
    is known; it is found by reading them otherwise.
    """

    manifest: DataFrame
    documents: DataFrame
    archives: DataFrame
    file_variables: DataFrame
    waves: dict[str, DataFrame]
    stored: DataFrame | None = None
    delivered: dict[int, tuple[str, ...]] | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        wave_tables: tuple[str, ...] = tb.WAVE_TABLES,
    ) -> "SurveyTables":
        def read(name: str) -> DataFrame:
            return tb.read_table(spark, folder, name)

        return cls(
            manifest=read(tb.MANIFEST),
            documents=read(tb.DOCUMENTS),
            archives=read(tb.ARCHIVES),
            file_variables=read(tb.FILE_VARIABLES),
            waves={name: read(name) for name in wave_tables},
            stored=read(tb.STORED),
        )


@dataclass
class YearVariable:
    name: str
    ordinal: int
    is_text: bool
    format: str | None


@dataclass
class Survey:
    """Input tables plus labelling rules.

    ``sentinel_codes`` and ``exempt_formats`` configure which codebook labels
    are nulled before labelling.  ``overrides`` bind variables to formats of
    other names (see ``resolve_formats``).  Variables in ``keep_double`` are
    stored as double, which identifiers of more than seven digits need.
    """

    spark: SparkSession
    tables: SurveyTables
    sentinel_codes: tuple[str, ...] = SENTINEL_CODES
    exempt_formats: tuple[str, ...] = ()
    overrides: tuple[Override, ...] = ()
    keep_double: frozenset[str] = frozenset()
    derived: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **rules) -> "Survey":
        return cls(spark, SurveyTables.load(spark, folder), **rules)

    def with_rules(self, **rules) -> "Survey":
        """The same survey under other labelling rules; its codebook is not parsed again."""
        other = replace(self, derived={}, **rules)
        other.__dict__["codebook"] = self.codebook
        return other

    # ------------------------------------------------------------------ codebook
    @cached_property
    def codebook(self) -> DataFrame:
        """The long codebook each year labels with (labels as parsed).

        Checkpointed: it is small (sized by the codebook documents) and read
        by several plans of one job, which then start from the stored rows.
        """
        from wavelore.plans.store import cut_lineage

        t = self.tables
        return cut_lineage(year_codebook(t.manifest, t.documents, t.archives))

    @cached_property
    def labelling_codebook(self) -> DataFrame:
        """The codebook with sentinel labels nulled: what labelling looks up."""
        return null_sentinels(self.codebook, self.sentinel_codes, self.exempt_formats)

    @cached_property
    def bindings(self) -> DataFrame:
        """``year, var, format`` for every variable of every year
        (checkpointed, sized by years times variables)."""
        from wavelore.plans.store import cut_lineage

        return cut_lineage(resolve_formats(self.tables.file_variables, self.codebook, self.overrides))

    # ------------------------------------------------------------- schema facts
    @cached_property
    def variables(self) -> DataFrame:
        return file_variable_names(self.tables.file_variables)

    @cached_property
    def table_types(self) -> dict[str, dict[str, bool]]:
        """Per wave table: column name -> whether it is a text column."""
        out = {}
        for name, df in self.tables.waves.items():
            out[name] = {
                f.name: isinstance(f.dataType, T.StringType)
                for f in df.schema.fields
                if f.name != tb.YEAR_COLUMN
            }
        return out

    @cached_property
    def year_tables(self) -> dict[int, tuple[str, ...]]:
        """The wave tables that hold rows of each year (one aggregated scan of
        the year column per table); years without rows are absent."""
        if self.tables.delivered is not None:
            return self.tables.delivered
        out: dict[int, tuple[str, ...]] = {}
        for name, df in self.tables.waves.items():
            years = df.where(F.col(tb.YEAR_COLUMN).isNotNull()).select(tb.YEAR_COLUMN).distinct()
            for row in years.collect():
                out[int(row[0])] = (*out.get(int(row[0]), ()), name)
        return out

    @cached_property
    def year_variables(self) -> dict[int, list[YearVariable]]:
        """Each year's variables in file order, with text flag and format.

        A variable is text when a table with rows of the year has it as text;
        the format comes from the year's binding.
        """
        rows = (
            self.variables.join(self.bindings, ["year", "var"], "left")
            .select("year", "ordinal", "var", "format")
            .collect()
        )
        by_year: dict[int, list[YearVariable]] = {}
        for r in sorted(rows, key=lambda r: (r["year"], r["ordinal"])):
            by_year.setdefault(int(r["year"]), []).append(
                YearVariable(r["var"], int(r["ordinal"]), False, r["format"])
            )
        for year, items in by_year.items():
            for v in items:
                v.is_text = self._is_text(v.name, year)
        return by_year

    def _is_text(self, var: str, year: int) -> bool:
        kinds = {types[var] for types in self.table_types.values() if var in types}
        if len(kinds) <= 1:
            return kinds == {True}
        return any(self.table_types[table].get(var, False) for table in self.year_tables.get(year, ()))

    def table_years(self, table: str) -> set[int]:
        return {y for y, names in self.year_tables.items() if table in names}

    def year_guard(self, var: str, table: str, years: list[int] | None = None) -> str | None:
        """SQL condition keeping ``var`` only in years whose file holds it, or
        None when every year in scope does: ``years``, else those of ``table``."""
        present = set(self.present_years(var))
        scope = self.table_years(table) if years is None else {int(y) for y in years}
        if scope <= present:
            return None
        return year_in_sql(sorted(present & scope))

    def bound_years(self, var: str) -> list[int]:
        return sorted(y for y, vs in self.year_variables.items() for v in vs if v.name == var and v.format)

    def present_years(self, var: str) -> list[int]:
        return sorted(y for y, vs in self.year_variables.items() for v in vs if v.name == var)

    def variable_is_text(self, var: str) -> dict[int, bool]:
        return {y: v.is_text for y, vs in self.year_variables.items() for v in vs if v.name == var}

    def year_columns(self, year: int) -> list[str]:
        """Stored column order of one year: YEAR, then each variable followed
        by its label companion when bound."""
        cols = ["YEAR"]
        for v in self.year_variables.get(year, []):
            cols.append(v.name)
            if v.format:
                cols.append(v.name + LABEL_SUFFIX)
        return cols

    def unified_columns(self, years: set[int] | None = None) -> list[str]:
        """Columns of the all-years table (or of the given years): first-seen
        order over the years, newest year first."""
        seen: dict[str, None] = {}
        for year in sorted(self.year_variables, reverse=True):
            if years is not None and year not in years:
                continue
            for c in self.year_columns(year):
                seen.setdefault(c, None)
        return list(seen)


LABEL_SUFFIX = "_lbl"


def year_in_sql(years: list[int]) -> str:
    """SQL text: the row's file year is one of ``years``."""
    if not years:
        return "false"
    return f"{tb.YEAR_COLUMN} IN ({', '.join(str(int(y)) for y in sorted(set(years)))})"


def year_in(years: list[int]) -> F.Column:
    """True on rows whose file year is one of ``years``."""
    return F.expr(year_in_sql(years))
