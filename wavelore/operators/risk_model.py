"""Which traits go with an outcome when the others are held equal.

A weighted logistic regression on coded traits.  Respondents with the same codes
are alike to the model, so it is fitted to sums by combination of codes, whose
number doesn't grow with the data.  Standard errors follow the sample design.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.operators.variance import STRATUM, UNIT, units_per_stratum
from wavelore.operators.weighted import stacked
from wavelore.plans.store import stored_copy
from wavelore.workers import send_by_value

send_by_value(__name__)

#: Traits and the codes that count as answers.
TRAITS: Mapping[str, Sequence[int]] = {
    "_AGECAT": range(1, 7),
    "GENDERV": (1, 2),
    "EDUCLEV": range(1, 7),
    "SMOKED": (1, 2),
    "DIABSTAT3": range(1, 5),
}


def fitted_logit(x: np.ndarray, weight: np.ndarray, hits: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients that maximise the likelihood by Newton's method, each
    row's chance, and the inverse of the information matrix."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-x @ beta))
        inverse = np.linalg.pinv((x * (weight * chance * (1 - chance))[:, None]).T @ x)
        step = inverse @ (x.T @ (hits - weight * chance))
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta, chance, inverse


def design_covariance(scores: DataFrame, size: int) -> np.ndarray:
    """Covariance of a total of scores: rows hold ``YEAR, stratum, units`` and
    the ``score`` vector of one sampling unit.

    Each stratum adds the products of its units' differences from their mean,
    units without a row counting as zero; a single unit adds its own products.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, list] = {}
        for batch in batches:
            for key, rows in batch.groupby(["YEAR", "stratum", "units"]):
                z = np.stack(rows["score"].to_numpy())
                total = sums.setdefault(key, [np.zeros(size), np.zeros((size, size))])
                total[0] += z.sum(axis=0)
                total[1] += z.T @ z
        result = np.zeros((size, size))
        for (_, _, units), (total, products) in sums.items():
            result += (products - np.outer(total, total) / units) * units / (units - 1) if units > 1 else products
        yield pd.DataFrame({"row": range(size), "values": list(result)})

    parts = scores.repartition("YEAR", "stratum").mapInPandas(add, "row int, values array<double>")
    total = parts.select("row", F.posexplode("values")).groupBy("row", "pos").agg(F.sum("col").alias("value")).toPandas()
    result = np.zeros((size, size))
    result[total["row"], total["pos"]] = total["value"]
    return result


def health_risk_model(
    waves: Mapping[str, DataFrame],
    traits: Mapping[str, Sequence[int]] = TRAITS,
    variable: str = "HLTHRATE",
    valid_codes: Sequence[int] = (1, 2, 3, 4, 5),
    hit_codes: Sequence[int] = (4, 5),
) -> DataFrame:
    """``term, n, odds_ratio, se, low, high`` for an intercept and each code of
    each trait but its lowest: how the odds of ``hit_codes`` differ from those
    at the lowest code, with a 95% interval."""
    names = list(traits)
    rows = stacked(waves, [variable, *names, STRATUM, UNIT]).withColumnsRenamed({STRATUM: "stratum", UNIT: "unit"})
    kept = rows.where(F.col(variable).isin([float(c) for c in valid_codes]))
    for name, codes in traits.items():
        kept = kept.where(F.col(name).isin([float(c) for c in codes]))
    hit = F.col(variable).isin([float(c) for c in hit_codes])
    cells = stored_copy(
        kept.groupBy("YEAR", "stratum", "unit", *(F.col(t).cast("int").alias(t) for t in names)).agg(
            F.count("*").alias("n"), F.sum("w").alias("w"), F.sum(F.when(hit, F.col("w")).otherwise(0.0)).alias("hits")
        )
    )
    spark = cells.sparkSession
    schema = "term string, n bigint, odds_ratio double, se double, low double, high double"
    kinds = cells.groupBy(*names).agg(*(F.sum(c).alias(c) for c in ("n", "w", "hits"))).toPandas()
    if kinds.empty:
        return spark.createDataFrame([], schema)
    terms = [(t, int(code)) for t in names for code in sorted(kinds[t].unique())[1:]]
    x = np.column_stack([np.ones(len(kinds)), *(kinds[t] == code for t, code in terms)]).astype(float)
    beta, chance, inverse = fitted_logit(x, kinds["w"].to_numpy(), kinds["hits"].to_numpy())

    known = spark.createDataFrame(kinds[names].assign(chance=chance))
    left = F.col("hits") - F.col("chance") * F.col("w")
    score = [F.sum(left), *(F.sum(F.when(F.col(t) == code, left).otherwise(0.0)) for t, code in terms)]
    scores = (
        cells.join(F.broadcast(known), names)
        .groupBy("YEAR", "stratum", "unit")
        .agg(F.array(*score).alias("score"))
        .join(units_per_stratum(rows), ["YEAR", "stratum"])
        .select("YEAR", "stratum", "units", "score")
    )
    se = np.sqrt(np.diag(inverse @ design_covariance(scores, x.shape[1]) @ inverse))
    result = pd.DataFrame(
        {
            "term": ["intercept", *(f"{t}={code}" for t, code in terms)],
            "n": (x.T @ kinds["n"].to_numpy()).round().astype("int64"),
            "odds_ratio": np.exp(beta),
            "se": se,
            "low": np.exp(beta - 1.96 * se),
            "high": np.exp(beta + 1.96 * se),
        }
    )
    return spark.createDataFrame(result, schema)
