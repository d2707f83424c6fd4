"""Pooled and refitted weights on made-up respondents."""

import random
from collections import defaultdict

import pytest

from wavelore.operators.pooling import comparable_weights, pooled_survey


def test_samples_share_the_weight_of_the_main_one(spark):
    main = [(2015, 1, 1.0, 2.9, 10.0), (2015, 2, 1.0, None, 30.0), (2015, 2, 1.0, None, 30.0), (2015, 3, 2.0, 1.0, 5.0), (2014, 4, 1.0, 1.0, 7.0)]
    boost = [(2015, 11, 1.0, 3.0, 1.0), (2015, 12, 1.0, 4.0, 3.0), (2015, 13, 3.0, 4.0, 9.0)]
    schema = "file_year smallint, CASEID bigint, _PROV double, {} double, _DUALWT double"
    rows = pooled_survey(spark.createDataFrame(main, schema.format("DIABSTAT3")), spark.createDataFrame(boost, schema.format("DIABSTAT"))).collect()
    assert {r["CASEID"]: (r["source"], r["diabetes"], r["weight"]) for r in rows} == {
        1: ("main", 2, 5.0),
        2: ("main", None, 15.0),
        3: ("main", 1, 5.0),
        4: ("main", 1, 7.0),
        11: ("boost", 3, 5.0),
        12: ("boost", 4, 15.0),
        13: ("boost", 4, 9.0),
    }
    assert len(rows) == 7 and {r["health"] for r in rows} == {None}


def test_landline_respondents_stand_for_the_whole_sample(spark):
    rng = random.Random(8)
    margins = ("_PROV", "GENDERV", "_AGECAT")
    rows = [
        (2011 + i % 2, float(i), 2.0 if i % 7 == 0 or i % 3 else 1.0, float(rng.randrange(4)), float(rng.choice([1, 2, 9])), float(rng.randrange(3)), rng.uniform(1, 9))
        for i in range(600)
    ]
    rows += [(2011, 1000.0, 2.0, 50.0, 1.0, 1.0, 40.0), (2013, 1001.0, 1.0, 1.0, 1.0, 1.0, 3.0), (2013, 1002.0, 1.0, 2.0, 2.0, 1.0, 4.0), (2014, 1003.0, 2.0, 2.0, 2.0, 1.0, 4.0)]
    dual = spark.createDataFrame(rows + rows[:5], f"file_year smallint, CASEID double, PHONETYP double, {', '.join(f'{m} double' for m in margins)}, _DUALWT double")
    early = spark.createDataFrame([(2010, 5000.0, 2.5), (2010, 5000.0, 2.5)], "file_year smallint, CASEID double, _LANDWT double")
    found = {(r["YEAR"], r["CASEID"]): r["weight"] for r in comparable_weights({"early": early, "dual": dual}).collect()}
    assert set(found) == {(2010, 5000)} | {(r[0], int(r[1])) for r in rows if r[2] == 1}
    assert found[2010, 5000] == 2.5
    # all respondents of 2013 have landlines
    assert (found[2013, 1001], found[2013, 1002]) == (pytest.approx(3.0), pytest.approx(4.0))
    for year in (2011, 2012):
        people = [r for r in rows if r[0] == year]
        total = sum(r[6] for r in people)
        assert sum(w for (y, _), w in found.items() if y == year) == pytest.approx(total)
        for place in (3, 4, 5):
            wanted, have = defaultdict(float), defaultdict(float)
            for r in people:
                wanted[r[place]] += r[6]
                if r[2] == 1:
                    have[r[place]] += found[year, int(r[1])]
            covered = sum(wanted[c] for c in have)
            assert have == pytest.approx({c: wanted[c] * total / covered for c in have}, rel=1e-6)
