"""Physical plans of the labelling paths: narrow, JVM-only, pruned."""

import pytest

from wavelore.operators.labelling import COMPILED_METHOD, METHOD_LIMIT, label_columns, unify_waves, wave_year
from wavelore.plans import build
from wavelore.plans import store as st


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_labelling_is_one_narrow_stage(survey001):
    plan = _plan(wave_year(survey001, 2016))
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "EqualTo(file_year,2016)" in plan
    assert plan.count("FileScan parquet") + plan.count("Scan parquet") >= 1


def test_unified_projection_reads_only_needed_columns(survey001):
    df = unify_waves(survey001, ["YEAR", "_PROV_lbl", "HLTHRATE_lbl"])
    plan = _plan(df)
    assert "OTHRSPEC" not in plan and "_LANDWT" not in plan and "CASEID" not in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("own", [None, "9000"])
def test_wide_projections_are_split_into_methods_that_the_jvm_compiles(spark, survey001, own):
    before = spark.conf.get(METHOD_LIMIT, None)
    try:
        spark.conf.unset(METHOD_LIMIT)
        if own:
            spark.conf.set(METHOD_LIMIT, own)
        unify_waves(survey001)
        assert spark.conf.get(METHOD_LIMIT) == (own or str(COMPILED_METHOD))
    finally:
        spark.conf.unset(METHOD_LIMIT)
        if before:
            spark.conf.set(METHOD_LIMIT, before)


def test_long_form_looks_labels_up_by_a_join(survey001):
    """Spark interprets what stands below a higher-order function; no cell is labelled there."""
    plan = _plan(label_columns(survey001))
    assert "lambdafunction" not in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_rows_are_counted_by_file_before_the_year_is_read_from_its_path(spark, survey001, tmp_path):
    build.load_year(survey001, str(tmp_path), 2016)
    counted = build.stored_rows(spark, str(tmp_path), [2016])
    assert _plan(counted).count("HashAggregate") >= 4
    assert [tuple(r) for r in counted.collect()] == [(2016, wave_year(survey001, 2016).count())]


def test_table_sizes_read_stored_files_once(spark, survey001, tmp_path):
    build.load_year(survey001, str(tmp_path), 2016)
    sizes = build.table_sizes(spark, str(tmp_path))
    assert _plan(sizes).count("FileScan parquet") == 1
    rows = wave_year(survey001, 2016).count()
    assert sorted(map(tuple, sizes.collect())) == [("survey", rows), ("survey_2016", rows)]


@pytest.fixture
def written(monkeypatch, spark):
    """What is written by year: the plan of each write and how many files its tasks keep open."""
    seen, write = [], st.write_parquet

    def write_seen(df, path, partition=None):
        if partition:
            seen.append((df._jdf.queryExecution().optimizedPlan().toString(), spark.conf.get(st.OPEN_FILES_LIMIT, None)))
        return write(df, path, partition)

    monkeypatch.setattr(st, "write_parquet", write_seen)
    return seen


def check_written_where_labelled(spark, written):
    assert written and all(limit == str(st.OPEN_FILES) for _, limit in written)
    assert not any("Repartition" in plan or "Rebalance" in plan or "Sort" in plan for plan, _ in written)
    assert spark.conf.get(st.OPEN_FILES_LIMIT, None) is None


def test_years_are_stored_without_a_shuffle(spark, survey001, tmp_path, written):
    build.load_years(survey001, str(tmp_path), [1995, 2016, 2017])
    check_written_where_labelled(spark, written)
    build.load_year(survey001, str(tmp_path), 2016)
    check_written_where_labelled(spark, written)


def test_numeric_variables_bring_no_maps_of_listed_codes(survey001):
    joined = unify_waves(survey001, ["YEAR", "HLTHRATE_lbl"])._jdf.queryExecution().optimizedPlan().toString()
    assert "_listed_HLTHRATE" in joined and "_codes_HLTHRATE" not in joined


def test_the_copy_of_all_years_is_written_without_a_shuffle(spark, survey001, tmp_path, written):
    build.materialize(survey001, str(tmp_path))
    check_written_where_labelled(spark, written)
