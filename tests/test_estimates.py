"""Estimates on made-up respondents against plain Python."""

import math
import random
from collections import defaultdict

import pytest

from wavelore.operators.analysis import analysis_extract, prevalence_top_k, prevalence_trend
from wavelore.operators.risk_model import health_risk_model
from wavelore.operators.variance import design_based_prevalence
from wavelore.operators.weighted import age_standardized_prevalence, design_summary, single_psu_strata


@pytest.fixture(scope="module")
def people():
    rng = random.Random(5)
    rows = []
    for i in range(600):
        year, province = rng.choice([2010, 2011]), rng.choice([1, 2, 3])
        stratum = rng.randrange(6)
        unit = 1 if stratum == 0 else rng.randrange(4)
        health = 4.0 if province == 3 else rng.choice([1.0, 2.0, 4.0, 5.0, 7.0, None, math.nan])
        age = rng.choice([7.0, None, math.nan, 18.0, 30.0, 50.0, 80.0])
        rows.append((year, float(province), float(stratum), float(10 * stratum + unit), health, age, rng.uniform(1, 50)))
    return rows


@pytest.fixture(scope="module")
def waves(spark, people):
    columns = "file_year smallint, _PROV double, _STSTR double, _PSU double, HLTHRATE double, AGEYRS double, {} double"
    return {
        "early": spark.createDataFrame([r for r in people if r[0] == 2010], columns.format("_LANDWT")),
        "dual": spark.createDataFrame([r for r in people if r[0] == 2011], columns.format("_DUALWT")),
    }


def test_standard_errors_follow_the_design(waves, people):
    found = {(r["province"], r["YEAR"]): r for r in design_based_prevalence(waves).collect()}
    assert set(found) == {(p, y) for p in (1, 2, 3) for y in (2010, 2011)}
    for (province, year), row in found.items():
        kept = [r for r in people if (r[1], r[0]) == (province, year) and r[4] in (1, 2, 4, 5)]
        weight = sum(r[6] for r in kept)
        p = sum(r[6] for r in kept if r[4] >= 4) / weight
        variance = 0
        for stratum in {r[2] for r in people if r[0] == year}:
            totals = {r[3]: 0.0 for r in people if (r[0], r[2]) == (year, stratum)}
            for r in kept:
                if r[2] == stratum:
                    totals[r[3]] += r[6] * ((r[4] >= 4) - p) / weight
            m, mean = len(totals), sum(totals.values()) / len(totals)
            variance += sum((t - mean) ** 2 for t in totals.values()) * m / (m - 1) if m > 1 else sum(totals.values()) ** 2
        se = 100 * math.sqrt(variance)
        assert row["n"] == len(kept)
        assert row["pct"] == pytest.approx(100 * p)
        assert row["se"] == pytest.approx(se, abs=1e-9)
        assert row["low"] == pytest.approx(max(0, 100 * p - 1.96 * se), abs=1e-9)
        assert row["high"] == pytest.approx(min(100, 100 * p + 1.96 * se), abs=1e-9)
        if province == 3:
            assert row["se"] == 0 and row["low"] == row["high"] == 100


def test_one_trait_gives_the_odds_of_its_groups(waves, people):
    """With a single trait, the model's odds are those of its groups, and an intercept alone has the error of a share."""
    dual = {"dual": waves["dual"]}
    rows = {r["term"]: r for r in health_risk_model(dual, {"_PROV": (1, 2)}).collect()}
    kept = lambda p: [r for r in people if r[0] == 2011 and r[1] == p and r[4] in (1, 2, 4, 5)]
    odds = lambda p: sum(r[6] for r in kept(p) if r[4] >= 4) / sum(r[6] for r in kept(p) if r[4] < 4)
    assert list(rows) == ["intercept", "_PROV=2"]
    assert rows["intercept"]["odds_ratio"] == pytest.approx(odds(1))
    assert rows["_PROV=2"]["odds_ratio"] == pytest.approx(odds(2) / odds(1))
    assert (rows["intercept"]["n"], rows["_PROV=2"]["n"]) == (len(kept(1)) + len(kept(2)), len(kept(2)))
    share = {r["province"]: r for r in design_based_prevalence(dual).collect()}[1]
    alone = health_risk_model(dual, {"_PROV": (1,)}).first()
    p = share["pct"] / 100
    assert alone["se"] == pytest.approx(share["se"] / 100 / (p * (1 - p)))
    assert alone["high"] == pytest.approx(alone["odds_ratio"] * math.exp(1.96 * alone["se"]))


def test_strata_with_a_single_unit(waves, people):
    rows = single_psu_strata(waves).collect()
    assert [(r["YEAR"], r["stratum"], r["psu"]) for r in rows] == [(2010, 0, 1), (2011, 0, 1)]
    listed = design_summary(waves).where("psus = 1").select("YEAR", "stratum", "n").collect()
    assert [(r["YEAR"], r["stratum"], r["n"]) for r in rows] == [tuple(r) for r in listed]
    assert rows[0]["weight_total"] == pytest.approx(sum(r[6] for r in people if r[0] == 2010 and r[2] == 0))


def test_shares_are_adjusted_to_one_age_structure(waves, people):
    group = lambda age: None if age is None or math.isnan(age) or age < 18 else sum(age >= s for s in (25, 35, 45, 55, 65))
    standard = defaultdict(float)
    for r in people:
        if r[0] == 2010 and group(r[5]) is not None:
            standard[group(r[5])] += r[6]
    for row in age_standardized_prevalence(waves, standard_year=2010).collect():
        kept = [r for r in people if (r[1], r[0]) == (row["province"], row["YEAR"]) and group(r[5]) is not None and r[4] in (1, 2, 4, 5)]
        share = lambda rows: 100 * sum(r[6] for r in rows if r[4] >= 4) / sum(r[6] for r in rows)
        adjusted = sum(w * share([r for r in kept if group(r[5]) == g]) for g, w in standard.items()) / sum(standard.values())
        assert row["n"] == len(kept)
        assert row["pct"] == pytest.approx(share(kept))
        assert row["adjusted_pct"] == pytest.approx(adjusted)
    without = {k: df.where("AGEYRS <> 80 OR file_year = 2010") for k, df in waves.items()}
    assert {(r["YEAR"], r["adjusted_pct"] is None) for r in age_standardized_prevalence(without, standard_year=2010).collect()} == {
        (2010, False),
        (2011, True),
    }


def test_label_case_counts_unless_ignored(spark):
    rows = [("North", 1995, "FAIR"), ("North", 1995, "GOOD"), ("North", 1996, "Fair"), (None, 1996, None), (None, 1996, "Good")]
    table = spark.createDataFrame(rows, "_PROV_lbl string, YEAR smallint, HLTHRATE_lbl string")
    assert [tuple(r) for r in prevalence_trend(table).collect()] == [(1995, 0.0), (1996, 50.0)]
    assert [tuple(r) for r in prevalence_trend(table, ignore_case=True).collect()] == [(1995, 50.0), (1996, 50.0)]
    top = [tuple(r) for r in prevalence_top_k(table, ignore_case=True, k=2).collect()]
    assert top == [("North", 1996, 100.0), ("North", 1995, 50.0)]


def test_extract_holds_valid_answers_of_one_year(spark):
    rows = [(2024, "North", 1.0, 2.5), (2024, None, 6.0, 1.0), (2024, "North", 7.0, 1.0), (2024, "North", None, 1.0), (2023, "North", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "YEAR smallint, _PROV_lbl string, HLTHRATE float, _DUALWT float")
    found = analysis_extract(table, 2024)
    assert found.count() == 2
    assert {r["HLTHRATE"] for r in found.collect()} == {1.0, 6.0}
