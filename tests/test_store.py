"""Storing years, restarting loads, catalog, streams and document jobs."""

import os
import pathlib
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wavelore import jobs
from wavelore.operators.labelling import unify_waves, wave_year
from wavelore.plans import build
from wavelore.plans import store as st
from wavelore.streaming.ingest import ingest_stream, monitor_prevalence
from wavelore.sources.archives import archive_extract
from wavelore.survey import Survey


ROWS_PER_YEAR = "SELECT file_year, count(*) FROM {} GROUP BY 1"


def delivered_rows(duck, table="(SELECT file_year FROM early_waves UNION ALL SELECT file_year FROM mid_waves UNION ALL SELECT file_year FROM dual_waves)"):
    return dict(duck.sql(ROWS_PER_YEAR.format(table)).fetchall())


def test_wave_write_replaces_only_its_year(spark, survey001, duck):
    root = st.new_store(spark)
    build.load_years(survey001, root, [2015, 2016])
    before = st.current_paths(spark, root)
    first = build.wave_write(survey001, root, 2016)
    assert first.columns == survey001.year_columns(2016)
    assert st.current_paths(spark, root) == before
    again = build.wave_write(survey001, root, 2016, force=True)
    assert again.count() == first.count() == delivered_rows(duck)[2016]
    after = st.current_paths(spark, root)
    assert after[2015] == before[2015] and after[2016] != before[2016]
    assert [r["version"] for r in st.superseded(spark, root).collect()] == before[2016]
    (current,) = after[2016]
    codecs = {pq.ParquetFile(os.path.join(current.removeprefix("file:"), f)).metadata.row_group(0).column(0).compression
              for f in os.listdir(current.removeprefix("file:")) if f.endswith(".parquet")}
    assert codecs == {"ZSTD"}


def test_incremental_load_then_nothing_left(spark, survey001, duck):
    root = st.new_store(spark)
    first = {r["year"]: (r["action"], r["rows"]) for r in build.incremental_load(survey001, root, survey001.tables.stored).collect()}
    assert first[2019] == ("load", delivered_rows(duck)[2019])  # half-written before
    assert first[2016] == ("skip", None)
    assert 1985 not in first
    # the earlier run's files are not here, so the year is complete but not read
    assert 2016 in {r["year"] for r in st.completed(spark, root).collect()}
    assert 2016 not in st.current_paths(spark, root)
    assert {r["action"] for r in build.incremental_load(survey001, root).collect()} == {"skip"}


def test_years_without_data_are_reported(spark, survey001):
    tables = replace(survey001.tables, waves={"dual_waves": survey001.tables.waves["dual_waves"].where("file_year IN (2015, 2016)")})
    tables.manifest = tables.manifest.where("year IN (2015, 2016, 2017)")
    survey = Survey(spark, tables)
    root = st.new_store(spark)
    actions = {r["year"]: (r["action"], r["rows"] is None) for r in build.incremental_load(survey, root).collect()}
    assert actions == {2015: ("load", False), 2016: ("load", False), 2017: ("no data", True)}
    built = {r["year"]: r["rows"] for r in build.full_build(survey, root).collect()}
    assert built[2017] == 0 and built[2015] > 0
    facts = {r["key"]: r["value"] for r in build.build_summary(spark, root).collect()}
    assert facts["years_loaded"] == "2015,2016" and facts["loaded_rows"] == str(built[2015] + built[2016])


def test_finished_store_opens_without_a_build(spark, survey001, sf001, duck):
    root = st.new_store(spark)
    built = {r["year"]: r["rows"] for r in build.full_build(survey001, root).collect()}
    assert built == delivered_rows(duck)
    before = st.current_paths(spark, root)
    for name in ("survey", "survey_1995", "value_labels"):
        spark.catalog.dropTempView(name)
    assert build.open_store(spark, root) == sorted(built, reverse=True)
    assert spark.table("survey_1995").columns == survey001.year_columns(1995)
    assert spark.table("survey").count() == sum(built.values())
    assert spark.table("value_labels").where("var = 'HLTHRATE' AND year = 2016 AND value = '5'").first()["label"] == "Poor"
    sizes = {r["table_name"]: r["rows"] for r in jobs.catalog_build(spark, sf001, store=root).collect()}
    assert sizes["survey"] == sum(built.values()) and sizes["survey_2016"] == built[2016]
    scans = {r["year"]: (r["rows"], r["columns"]) for r in jobs.wave_scan(spark, sf001, [1995, 2014, 2099], store=root).collect()}
    assert scans == {y: (built[y], len(survey001.year_columns(y))) for y in (1995, 2014)}
    catalog = jobs.column_catalog(spark, sf001, store=root).where("year = 1995").collect()
    assert [r["column"] for r in catalog] == survey001.year_columns(1995)
    assert st.current_paths(spark, root) == before


def test_materialize_replaces_its_table(spark, survey001, duck):
    root = st.new_store(spark)
    build.materialize(survey001, root, view="copied_survey")
    again = build.materialize(survey001, root, view="copied_survey")
    assert dict(again.dtypes)["YEAR"] == "smallint"
    assert again.columns == unify_waves(survey001).columns == spark.table("copied_survey").columns
    for table in (again, spark.table("copied_survey")):
        assert {r["YEAR"]: r["count"] for r in table.groupBy("YEAR").count().collect()} == delivered_rows(duck)


def sorted_rows(df):
    return sorted(map(repr, df.collect()))


def deliver(df, source, name, tmp_path):
    df.coalesce(1).write.parquet(str(tmp_path / name))
    (part,) = (tmp_path / name).glob("*.parquet")
    shutil.copy(part, source / f"{name}.parquet")


def forget_last_commit(store, stream):
    """Leave the stream as a stop after writing its last batch would."""
    commits = pathlib.Path(store.removeprefix("file:")) / "_checkpoints" / stream / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def test_streams_count_each_delivery_once(spark, survey001, sf001, tmp_path):
    source = tmp_path / "deliveries"
    source.mkdir()
    dual = survey001.tables.waves["dual_waves"]
    store = st.new_store(spark)
    types = wave_year(survey001, 2016).dtypes
    expected = sorted_rows(unify_waves(survey001).where("YEAR >= 2011").select(*[F.col(c).cast(t).alias(c) for c, t in types]))
    trend = [r for r in jobs.prevalence_trend(spark, sf001).collect() if r["YEAR"] >= 2011]
    for number, part in enumerate(dual.randomSplit([1.0, 1.0, 1.0], seed=7)):
        deliver(part, source, f"delivery-{number}", tmp_path)
        if number:
            rows = ingest_stream(survey001, str(source), store, batch_bytes=1)
            monitor = monitor_prevalence(survey001, str(source), store, batch_bytes=1)
    for _ in range(2):
        assert rows.dtypes == types
        assert sorted_rows(rows) == expected
        assert monitor.collect() == trend
        forget_last_commit(store, "stream_waves")
        forget_last_commit(store, "prevalence_monitor")
        rows = ingest_stream(survey001, str(source), store)
        monitor = monitor_prevalence(survey001, str(source), store)
    scans = {r["year"]: r["rows"] for r in build.wave_scan(spark, store, [2011, 2016]).collect()}
    assert scans == {y: dual.where(F.col("file_year") == y).count() for y in (2011, 2016)}
    build.load_years(survey001, store, [2016])
    assert {r["rows"] for r in build.wave_scan(spark, store, [2016]).collect()} == {scans[2016]}


def test_streams_read_a_table_of_part_files(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "dual_waves.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    dual = spark.read.parquet(f"{sf001}/dual_waves.parquet")
    dual.repartition(3).write.parquet(str(tmp_path / "dual_waves.parquet"))
    assert jobs.stream_wave_ingest(spark, str(tmp_path)).count() == dual.count()
    assert jobs.stream_prevalence_monitor(spark, str(tmp_path)).count() == 14


def test_archive_members_and_missing_member(spark, sf001):
    got = {r["archive"]: r["member"] for r in jobs.archive_extract(spark, sf001).collect()}
    assert got["FMT23.zip"] == "Format23.sas"
    assert got["HHS2014XPT.zip"].strip().upper().endswith(".XPT")
    bad = spark.createDataFrame([(2000, "format_zip", "X.zip", "notes.txt", 1, None)],
                                "year smallint, kind string, archive string, member string, member_bytes bigint, content binary")
    with pytest.raises(Exception, match="X.zip"):
        archive_extract(bad).collect()


def test_artifact_scan_decodes_like_python(spark, sf001):
    raw = {r["path"]: (r["kind"], bytes(r["content"])) for r in spark.read.parquet(f"{sf001}/codebook_docs.parquet").collect()}
    for r in jobs.artifact_scan(spark, sf001).collect():
        kind, content = raw[r["path"]]
        expected = content.decode("latin-1") if kind != "layout_html" else content.decode("utf-8", errors="replace")
        assert r["text"] == expected, r["path"]


def test_codebook_json_round_trip(spark, sf001):
    back = jobs.codebook_json(spark, sf001)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, jobs.year_codebook(spark, sf001).collect()))


def test_an_opened_store_needs_no_inputs(spark, survey001, sf001):
    store = st.new_store(spark)
    built = {r["table_name"]: r["rows"] for r in jobs.catalog_build(spark, sf001, store).collect()}
    before = sorted(r["path"] for r in st.read_written_files(spark, store).collect())
    for _ in range(2):
        rows = jobs.open_store(spark, "/no/such/folder", store).collect()
        assert {r["table_name"]: r["rows"] for r in rows} == built
    widths = {r["table_name"]: r["columns"] for r in rows}
    assert widths["survey"] == len(unify_waves(survey001).columns)
    assert widths["survey_2016"] == len(wave_year(survey001, 2016).columns)
    assert spark.sql("SELECT count(*) FROM survey WHERE YEAR = 2016").first()[0] == built["survey_2016"]
    assert sorted(r["path"] for r in st.read_written_files(spark, store).collect()) == before


def test_a_store_can_be_read_after_an_incremental_load(spark, sf001):
    store = st.new_store(spark)
    actions = {r["year"]: r["action"] for r in jobs.incremental_load(spark, sf001, store).collect()}
    assert {r["action"] for r in jobs.incremental_load(spark, sf001, store).collect()} == {"skip"}
    loaded = {f"survey_{y}" for y, action in actions.items() if action == "load"}
    assert {r["table_name"] for r in jobs.open_store(spark, sf001, store).collect()} == loaded | {"survey"}


def test_streams_accept_new_years(spark, survey001, tmp_path):
    dual = survey001.tables.waves["dual_waves"]
    waves = dict(survey001.tables.waves, dual_waves=dual.where("false"))
    survey = Survey(spark, replace(survey001.tables, waves=waves))
    source = tmp_path / "deliveries"
    source.mkdir()
    store = st.new_store(spark)
    for year in (2012, 2024):
        deliver(dual.where(F.col("file_year") == year), source, f"delivery-{year}", tmp_path)
        rows = ingest_stream(survey, str(source), store)
    for year in (2012, 2024):
        expected = wave_year(survey001, year)
        assert sorted_rows(rows.where(F.col("YEAR") == year).select(expected.columns)) == sorted_rows(expected)
    assert rows.count() == dual.where("file_year IN (2012, 2024)").count()


def test_document_validation(spark, sf001):
    rows = {r["path"]: r for r in jobs.document_validation(spark, sf001).collect()}
    assert rows["raw/1999/SASOUT99.SAS"]["status"] == "empty"
    assert all(r["status"] in ("ok", "empty", "error") for r in rows.values())
    assert rows["raw/2016/FMT16.sas"]["rows"] > 0
