"""How filters of a document corpus interact: what each removes, alone and behind others.

Every document fails some set of five filters.  Counts of these sets tell how
many documents each coalition of filters removes; from the 32 coalitions
follow the steps of every order and each filter's Shapley value, its mean
share of the removals over all orders.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.lineage import checkpointed

#: The filters in the order of their bits: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COPIES = 1 << FILTERS.index("E")

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"

STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails; words are split at ASCII white space."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    tests = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
        len(data) > len(data.translate(None, SYMBOLS)),
    )
    return sum(1 << bit for bit, failed in enumerate(tests) if failed)


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents by language and set of failed filters.

    ``failed`` holds a bit for each filter.  Copies are told by SHA-256 of the
    whole text; the row with the smallest ``doc_id`` passes, as do repeated
    rows with that id and rows without an id.  NULL texts count as empty, NULL
    languages as the empty string.  An id labelled twice has a label if any
    of its rows has.  Other columns are ignored.
    """

    @F.pandas_udf("int")
    def failures(texts: pd.Series) -> pd.Series:
        return pd.Series([failed_filters(t) for t in texts], dtype="int32")

    text = F.coalesce("text", F.lit(""))
    tested = checkpointed(
        documents.select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")
        )
    )
    # Joined on digest and id together, so that a text with very many copies is spread over tasks.
    firsts = tested.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        tested.join(firsts, ["digest", "doc_id"], "left")
        .join(marks, "doc_id", "left")
        .groupBy("part", (F.col("failed") + F.when(copy, COPIES).otherwise(0)).alias("failed"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("toxic") == 1).alias("toxic"),
        )
    )


def solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """Solution of a regular system of linear equations, exact."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(worth: Callable[[int], int], players: int) -> list[Fraction]:
    """Shapley values of a game, where ``worth`` gives the value of a coalition's bits.

    They are the additive game nearest to the given one: the least squares
    over all coalitions, each weighted by the Shapley kernel of its size, with
    the values held to sum to the worth of all players.  The normal equations
    with a multiplier for that constraint are solved in fractions.
    """
    everyone = (1 << players) - 1
    matrix = [[Fraction(0)] * (players + 1) for _ in range(players + 1)]
    right = [Fraction(0)] * players + [Fraction(worth(everyone))]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            right[i] += weight * worth(coalition)
            for j in members:
                matrix[i][j] += weight
    for i in range(players):
        matrix[i][players] = matrix[players][i] = Fraction(1)
    return solved(matrix, right)[:players]


def order_steps(cells: pd.DataFrame) -> pd.DataFrame:
    """All steps of all filter orders for one part, from its at most 32 rows of ``failure_counts``."""
    failed = cells["failed"].to_numpy()
    coalitions = np.arange(1 << len(FILTERS))
    removes = (failed[None, :] & coalitions[:, None]) != 0
    removed, good, toxic = ((removes @ cells[c].to_numpy()).tolist() for c in ("documents", "good", "toxic"))
    everyone, total = len(coalitions) - 1, int(cells["documents"].sum())
    values = [int(v * factorial(len(FILTERS))) for v in shapley_values(removed.__getitem__, len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append(
                (
                    name,
                    step,
                    total - removed[after],
                    here,
                    removed[1 << i] - here,
                    removed[everyone] - removed[everyone ^ 1 << i],
                    good[after] - good[before],
                    toxic[after] - toxic[before],
                    values[i],
                )
            )
            before = after
    names = [field.split()[0] for field in STEP_SCHEMA.split(", ")]
    steps = pd.DataFrame(rows, columns=names[1:])
    steps.insert(0, names[0], cells["part"].iloc[0])
    return steps


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, filter order and step, with the counts that ``STEP_SCHEMA`` names.

    ``removed`` counts documents that leave at the step, ``redundant`` those
    that fail its filter but left before, ``unique_fails`` those that fail no
    other, and ``shapley`` the filter's removals summed over all orders.  An
    empty table gives no rows.
    """
    return failure_counts(documents, labels).groupBy("part").applyInPandas(order_steps, STEP_SCHEMA)


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over every document of a corpus."""
    return filter_interactions(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
