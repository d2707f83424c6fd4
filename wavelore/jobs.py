"""Ready-to-run jobs: each takes a Spark session and a survey folder.

A survey folder holds the input tables as Parquet datasets (see
``wavelore.sources.tables``).  Every job reads what it needs from there and
returns a DataFrame; jobs that store data write under a fresh folder below
the session's shared work folder (``spark.checkpoint.dir``) unless a
``store`` path is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.operators import analysis as an
from wavelore.operators import binding as bnd
from wavelore.operators import codebook as cb
from wavelore.operators import formats as fmts
from wavelore.operators import harmonized
from wavelore.operators import labelling as lbl
from wavelore.operators import layout as lay
from wavelore.operators import pooling
from wavelore.operators import profiling as prof
from wavelore.operators import raw
from wavelore.operators import risk_model
from wavelore.operators import sasout as sas
from wavelore.operators import variables as var
from wavelore.operators import variance
from wavelore.operators import weighted as wt
from wavelore.operators.binding import Override
from wavelore.operators.labelling import unify_waves, wave_year
from wavelore.plans import build
from wavelore.plans import documents as dplan
from wavelore.plans import store as st
from wavelore.plans import transport as tplan
from wavelore.sources import archives as arc
from wavelore.sources import documents as docs
from wavelore.sources import manifest as mf
from wavelore.sources import tables as tb
from wavelore.sources import transport
from wavelore.streaming import ingest as streams
from wavelore.survey import Survey, SurveyTables


_SURVEYS: dict[tuple[str, str], Survey] = {}


def _survey(spark: SparkSession, folder: str) -> Survey:
    """The survey of a folder, shared by the jobs of one Spark application:
    its codebook, bindings and code maps are derived once."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _SURVEYS:
        _SURVEYS[key] = Survey.load(spark, folder)
    return _SURVEYS[key]


#: 2003 names its health format differently.
HEALTH_IN_2003 = Override("HLTHRATE", "HLTHSTAT", 2003)

#: Formats in which codes like 7 and 9 are real categories.
PROVINCE_FORMATS = ("SPROV", "_PROV")

#: Transport files cut names to eight characters.
CUT_NAMES = (Override("DIABSTAT", "DIABSTAT3"),)

#: Numbers with more digits than a float holds.
IDENTIFIERS = ("CASEID", "_PSU")


def _unified(survey: Survey, columns: list[str]) -> DataFrame:
    return unify_waves(survey, columns)


# --------------------------------------------------------------- analyses
def prevalence_top_k(
    spark: SparkSession,
    folder: str,
    variable: str = an.DEFAULT_VARIABLE,
    labels: Sequence[str] = an.DEFAULT_LABELS,
    ignore_case: bool = False,
    k: int = 20,
) -> DataFrame:
    """Share of labelled answers in a label set by province and year, top k."""
    s = _survey(spark, folder)
    u = _unified(s, ["YEAR", an.label_of(an.STATE_VARIABLE), an.label_of(variable)])
    return an.prevalence_top_k(u, variable, labels, ignore_case, k)


def prevalence_trend(
    spark: SparkSession,
    folder: str,
    variable: str = an.DEFAULT_VARIABLE,
    labels: Sequence[str] = an.DEFAULT_LABELS,
    ignore_case: bool = False,
) -> DataFrame:
    """Share of labelled answers in a label set per year."""
    s = _survey(spark, folder)
    u = _unified(s, ["YEAR", an.label_of(variable)])
    return an.prevalence_trend(u, variable, labels, ignore_case)


def prevalence_by_age_group(
    spark: SparkSession,
    folder: str,
    variable: str = an.DEFAULT_VARIABLE,
    labels: Sequence[str] = an.DEFAULT_LABELS,
    ignore_case: bool = False,
    group: str = an.AGE_GROUP_VARIABLE,
) -> DataFrame:
    """Share of labelled answers in a label set per year and age group."""
    s = _survey(spark, folder)
    u = _unified(s, ["YEAR", an.label_of(variable), an.label_of(group)])
    return an.prevalence_by_age_group(u, variable, labels, ignore_case, group)


def frequency(spark: SparkSession, folder: str, variable: str = an.DEFAULT_VARIABLE) -> DataFrame:
    """Respondents per label of one variable over all years."""
    s = _survey(spark, folder)
    return an.frequency(_unified(s, ["YEAR", an.label_of(variable)]), variable)


def frequency_by_year(spark: SparkSession, folder: str, variable: str = an.DEFAULT_VARIABLE) -> DataFrame:
    """Respondents per year and label of one variable."""
    s = _survey(spark, folder)
    return an.frequency_by_year(_unified(s, ["YEAR", an.label_of(variable)]), variable)


def respondents_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents per province label and year."""
    s = _survey(spark, folder)
    return an.respondents_by_state_year(_unified(s, ["YEAR", an.label_of(an.STATE_VARIABLE)]))


def analysis_extract(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Valid answers of one year with province name and the era's weight."""
    s = _survey(spark, folder)
    weight = "_DUALWT" if year >= 2011 else "_LANDWT"
    u = _unified(s, ["YEAR", an.label_of(an.STATE_VARIABLE), an.DEFAULT_VARIABLE, weight])
    return an.analysis_extract(u, year)


def unify(spark: SparkSession, folder: str) -> DataFrame:
    """All labelled years stacked by column name."""
    return unify_waves(_survey(spark, folder))


# ------------------------------------------------------- raw-table estimates
def _waves(spark: SparkSession, folder: str):
    return SurveyTables.load(spark, folder).waves


def respondents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows per year."""
    return wt.respondents_by_year(_waves(spark, folder))


def weighted_estimates(spark: SparkSession, folder: str, variable: str = "HLTHRATE") -> DataFrame:
    """Weighted count and share per code and year."""
    return wt.weighted_estimates(_waves(spark, folder), variable)


def weighted_prevalence_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted share of fair or poor health by province and year."""
    return wt.weighted_prevalence_by_state(_survey(spark, folder))


def weighted_frequency_by_year(spark: SparkSession, folder: str, variable: str = "HLTHRATE") -> DataFrame:
    """Weighted share of each label of a variable per year."""
    return wt.weighted_frequency_by_year(_survey(spark, folder), variable)


def weighted_mean_by_year(spark: SparkSession, folder: str, variable: str = "WTKG") -> DataFrame:
    """Weighted mean of a measured variable per year."""
    return wt.weighted_mean_by_year(_waves(spark, folder), variable)


def weighted_population_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted respondent total per province and year."""
    return wt.weighted_population_by_state(_waves(spark, folder))


def design_based_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fair or poor health by province and year with its standard
    error and confidence interval."""
    return variance.design_based_prevalence(_waves(spark, folder))


def age_standardized_prevalence(spark: SparkSession, folder: str, standard_year: int = 2000) -> DataFrame:
    """Share of fair or poor health by province and year, adjusted to the age
    structure of one year."""
    return wt.age_standardized_prevalence(_waves(spark, folder), standard_year=standard_year)


def health_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Traits that go with fair or poor health when the others are held equal."""
    return risk_model.health_risk_model({"dual_waves": tb.read_table(spark, folder, "dual_waves")})


def single_psu_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Strata with a single primary sampling unit."""
    return wt.single_psu_strata(_waves(spark, folder))


def design_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, primary sampling units and weight total per stratum."""
    return wt.design_summary(_waves(spark, folder))


def weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate weight quartiles per year."""
    return wt.weight_quantiles(_waves(spark, folder))


# ------------------------------------------------------- codebook and schema
def _tables(spark: SparkSession, folder: str) -> SurveyTables:
    return SurveyTables.load(spark, folder)


def select_years(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Years a run processes, newest first."""
    return mf.select_years(_tables(spark, folder).manifest, years)


def label_source_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's value-label source."""
    return mf.label_source_per_year(_tables(spark, folder).manifest).orderBy("year")


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest years completely stored by an earlier run, newest first."""
    t = _tables(spark, folder)
    return (
        mf.manifest_years(t.manifest)
        .join(st.complete_years(t.stored), "year", "left_semi")
        .orderBy(F.col("year").desc())
    )


def artifact_scan(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Landed codebook files the manifest names, decoded to text."""
    t = _tables(spark, folder)
    return docs.artifact_scan(t.manifest, t.documents, years)


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The member to use from each published archive."""
    return arc.archive_extract(_tables(spark, folder).archives).orderBy("archive")


def format_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-label rows of every format program and chosen format-archive
    member.  Where several programs of a year give the same code, the archive's
    label stands, else that of the first path."""
    t = _tables(spark, folder)
    programs = docs.documents_of_kind(t.documents, ["format_sas"]).unionByName(
        arc.format_archive_documents(t.archives).drop("archive")
    )
    parsed = cb.parse_codebook_documents(programs)
    rank = F.when(F.col("source") == "format_zip", 0).otherwise(1)
    return parsed.groupBy("year", "format", "value").agg(F.min_by("label", F.struct(rank, "path")).alias("label"))


def expand_code_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Every code spec of the format programs with the keys it stands for."""
    t = _tables(spark, folder)
    programs = docs.documents_of_kind(t.documents, ["format_sas"]).unionByName(
        arc.format_archive_documents(t.archives).drop("archive")
    )
    return fmts.expand_code_specs(programs)


def sasout_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-label rows of the early DATA-step programs."""
    t = _tables(spark, folder)
    return sas.sasout_labels(docs.documents_of_kind(t.documents, ["sasout_sas"])).select(
        "year", "var", "value", "label"
    )


def layout_table(spark: SparkSession, folder: str) -> DataFrame:
    """Variable layouts of every layout page."""
    t = _tables(spark, folder)
    return lay.layout_table(docs.documents_of_kind(t.documents, ["layout_html"]))


def year_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook each year labels with."""
    return _survey(spark, folder).codebook


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's codebook with sentinel labels nulled."""
    return _survey(spark, folder).labelling_codebook


def resolve_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Every variable of every year bound to its format (or NULL)."""
    return _survey(spark, folder).bindings


def binding_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Variables unbound in some years but bound in others."""
    return bnd.binding_gaps(_survey(spark, folder).bindings).orderBy("var", "year")


def value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """What each code means per year, keyed by format name."""
    return build.lookup_tables(_survey(spark, folder))[1]


def xport_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Variable descriptions from the data-file headers."""
    return var.xport_variables(_tables(spark, folder).file_variables)


def backfill_variable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Layout rows with missing descriptions filled from file headers."""
    t = _tables(spark, folder)
    layout = lay.layout_table(docs.documents_of_kind(t.documents, ["layout_html"]))
    return var.backfill_variable_labels(layout, var.xport_variables(t.file_variables))


def variable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each variable's description and section per year."""
    return build.lookup_tables(_survey(spark, folder))[0]


def variable_labels_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions for every year, layout first, file header otherwise."""
    t = _tables(spark, folder)
    return var.variable_labels_with_headers(
        variable_labels(spark, folder), var.xport_variables(t.file_variables)
    )


def describe_variable(spark: SparkSession, folder: str, name: str = "HLTHRATE") -> DataFrame:
    """A variable's description and section in each year."""
    return var.describe_variable(variable_labels(spark, folder), name)


def search_variables(spark: SparkSession, folder: str, term: str = "diabet") -> DataFrame:
    """Variables whose description contains a term."""
    return var.search_variables(variable_labels(spark, folder), term)


def describe_codes(spark: SparkSession, folder: str, variable: str = "AGEYRS", year: int = 2016) -> DataFrame:
    """A format's codes in one year in numeric order."""
    return prof.describe_codes(value_labels(spark, folder), variable, year)


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose label changes from one documented year to the next."""
    return prof.label_drift(value_labels(spark, folder))


def variable_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which each variable appears."""
    return var.variable_availability(_tables(spark, folder).file_variables)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Variables added and dropped from year to year."""
    return var.schema_drift(_tables(spark, folder).file_variables)


def rename_candidates(spark: SparkSession, folder: str, threshold: float = 0.4) -> DataFrame:
    """Variables that were probably renamed from one year's file to the next."""
    return var.rename_candidates(_tables(spark, folder).file_variables, threshold)


def type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Variables that are text in some years and numeric in others."""
    return prof.type_conflicts(_survey(spark, folder))


# --------------------------------------------------------- respondent rows
def wave_scan_raw(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """One year's delivered rows with exactly that year's variables."""
    return raw.wave_scan_raw(_survey(spark, folder), year)


def conform_wave(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """One year in its stored shape, without labels."""
    return wave_year(_survey(spark, folder), year, labels=False)


def code_key(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys of the coded cells of health rating and county."""
    return raw.code_keys(_tables(spark, folder).waves)


def label_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every bound coded cell of every row with its label (long form)."""
    return lbl.label_columns(_survey(spark, folder))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and labelled rows per year and bound variable."""
    return prof.label_coverage(_survey(spark, folder))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in the data that their bound format has no key for."""
    return prof.unmatched_codes(_survey(spark, folder))


def codebook_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every coded variable's values, their meaning and how many gave them."""
    return prof.codebook_report(_survey(spark, folder), variable_labels_with_headers(spark, folder))


def code_range_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in the data that lie in a range key of their bound format."""
    return prof.code_range_coverage(_survey(spark, folder))


def harmonized_survey(
    spark: SparkSession,
    folder: str,
    overrides: Sequence[Override] = (HEALTH_IN_2003,),
    exempt_formats: Sequence[str] = PROVINCE_FORMATS,
) -> DataFrame:
    """One record per respondent over all years, renamed variables joined."""
    survey = _survey(spark, folder).with_rules(overrides=tuple(overrides), exempt_formats=tuple(exempt_formats))
    return harmonized.harmonized_survey(survey)


def pooled_survey(spark: SparkSession, folder: str) -> DataFrame:
    """The boost sample's interviews joined to the main sample, with weights
    for both together."""
    boost = transport.archive_records(tb.read_table(spark, folder, tb.DATA_ARCHIVES))
    return pooling.pooled_survey(tb.read_table(spark, folder, "dual_waves"), boost)


def comparable_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of landline respondents for trends across the change of sampling frame."""
    return pooling.comparable_weights(_waves(spark, folder))


def xport_decode(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the landed data archives, decoded."""
    return transport.decoded_archives(tb.read_table(spark, folder, tb.DATA_ARCHIVES))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values per variable and year."""
    return prof.approx_column_cardinality(_survey(spark, folder))


def resent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent copies per yearly file."""
    return prof.resent_records(_waves(spark, folder))


def late_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews dated after their file's year, per yearly file."""
    return prof.late_interviews(_waves(spark, folder))


def validate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows per year against the published counts."""
    t = _tables(spark, folder)
    return prof.validate_row_counts(t.manifest, t.waves)


# ------------------------------------------------------------------ storage
def _store(spark: SparkSession, store: str | None) -> str:
    return store or st.new_store(spark)


def wave_load(spark: SparkSession, folder: str, year: int = 2016, store: str | None = None) -> DataFrame:
    """Label, conform and store one year; returns the stored rows."""
    s = _survey(spark, folder)
    return build.wave_write(s, _store(spark, store), year, force=True)


def wave_write(
    spark: SparkSession, folder: str, year: int = 2016, force: bool = False, store: str | None = None
) -> DataFrame:
    """Store one year unless already complete (or forced); returns it read back."""
    return build.wave_write(_survey(spark, folder), _store(spark, store), year, force)


def full_build(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Forced full build of every manifest year; one summary row per year."""
    return build.full_build(_survey(spark, folder), _store(spark, store))


def incremental_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load only years an earlier run left without complete output."""
    s = _survey(spark, folder)
    return build.incremental_load(s, _store(spark, store), s.tables.stored)


def transport_load(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    overrides: Sequence[Override] = CUT_NAMES,
    keep_double: Sequence[str] = IDENTIFIERS,
) -> DataFrame:
    """Load every year whose data archives have landed; returns the stored rows."""
    t = _tables(spark, folder)
    archives = tb.read_table(spark, folder, tb.DATA_ARCHIVES)
    survey = tplan.archive_survey(t.manifest, t.documents, t.archives, archives, overrides, keep_double)
    return tplan.transport_load(survey, _store(spark, store))


def _built(spark: SparkSession, folder: str, store: str | None) -> str:
    """A finished store: the given one, completed where needed, or a new one."""
    root = _store(spark, store)
    build.complete_build(_survey(spark, folder), root)
    return root


def catalog_build(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The catalog's tables with their row counts."""
    root = _built(spark, folder, store)
    build.open_store(spark, root)
    return build.table_sizes(spark, root).orderBy("table_name")


def open_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Open a finished store and list the tables it makes available.  Without
    ``store``, the survey in ``folder`` is built first."""
    return build.opened_tables(spark, store or _built(spark, folder, None))


def build_summary(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The four summary facts of a build (build time stored beside)."""
    return build.build_summary(spark, _built(spark, folder, store))


def wave_scan(spark: SparkSession, folder: str, years: Sequence[int] | None = None, store: str | None = None) -> DataFrame:
    """Rows and width of each stored year read back."""
    root = _built(spark, folder, store)
    stored = build.open_store(spark, root)
    return build.wave_scan(spark, root, stored if years is None else years)


def column_catalog(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The leaf columns of every stored year."""
    root = _built(spark, folder, store)
    return build.column_catalog(spark, root, st.current_paths(spark, root))


def materialize(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The all-years table copied into a table partitioned by YEAR."""
    return build.materialize(_survey(spark, folder), _store(spark, store), view="survey_table")


def codebook_extract(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Parse every codebook document into one long codebook (layouts written
    beside it)."""
    t = _tables(spark, folder)
    return dplan.extract_codebooks(t.documents, t.archives, _store(spark, store))


def codebook_json(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Codebooks written as one JSON document per year and read back."""
    survey = _survey(spark, folder)
    return dplan.codebook_json(survey.codebook, survey.tables.documents, _store(spark, store))


def layout_documents(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Layouts, completed from file headers, written as one JSON document per
    year and read back."""
    return dplan.layout_documents(backfill_variable_labels(spark, folder), _store(spark, store))


def document_validation(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Parse check of every landed document; bad ones are quarantined."""
    return dplan.document_validation(_tables(spark, folder).documents, _store(spark, store))


# ---------------------------------------------------------------- streaming
def _delivered(folder: str) -> str:
    # a pattern, because a stream reads a table in one file only through one
    return f"{folder.rstrip('/')}/dual_waves.parque[t]"


def stream_wave_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stream the dual-frame deliveries of a folder into the store, labelled
    per year; returns the stored rows."""
    s = _survey(spark, folder)
    return streams.ingest_stream(s, _delivered(folder), _store(spark, store), "dual_waves")


def stream_prevalence_monitor(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Yearly fair-or-poor share kept current while deliveries stream in."""
    s = _survey(spark, folder)
    return streams.monitor_prevalence(s, _delivered(folder), _store(spark, store), "dual_waves")
