"""Quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

import operator
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.boosting import TreeEnsemble, fit_trees
from wavelore.llm.training import in_fold, labelled_texts

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SENTENCE_MARKS = b".?"
SHOUTS = b"!"
COMMAS = b",;:"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"

#: Classes of ASCII bytes whose share of a document is a statistic.
BYTE_CLASSES = (UPPER, DIGITS, SENTENCE_MARKS, SHOUTS, COMMAS, SYMBOLS, b"\n")

#: Labelled documents used for fitting, at most.
MAX_TRAINING_ROWS = 20_000


def document_statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form; NULL counts as empty, and an empty text gives zeros."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * (len(BYTE_CLASSES) + 11)
    size, count = len(data), len(words)
    tally = Counter(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=count)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        *((size - len(data.translate(None, members))) / size for members in BYTE_CLASSES),
        np.log1p(size),
        np.log1p(count),
        float(lengths.mean()),
        float(lengths.std()),
        float(lengths.max()),
        len(tally) / count,
        len(tally) / np.sqrt(count),
        max(tally.values()) / count,
        sum(map(operator.eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        np.log1p(count / len(lines)),
    ]


def statistics_matrix(texts: pd.Series) -> np.ndarray:
    """One row of ``document_statistics`` per text."""
    return np.array([document_statistics(t) for t in texts], dtype=float).reshape(len(texts), len(BYTE_CLASSES) + 11)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TreeEnsemble:
    """Fit trees on at most ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``label`` (1: good).  Statistics are
    computed by Spark; only those numbers reach the driver.  Without usable
    labels every text scores one half.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_matrix(texts)))

    rows = labelled_texts(documents, labels, max_rows).select(statistics("text").alias("x"), "label").toPandas()
    if rows.empty:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(dtype=float))


def with_quality(documents: DataFrame, model: TreeEnsemble, column: str = "score") -> DataFrame:
    """Add the probability that each whole text is good, in ``column``.

    All rows and other columns stay as they are, repeated rows included; NULL
    and empty texts get the score of an empty document.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(statistics_matrix(texts)))

    return documents.withColumn(column, score(F.col("text")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a corpus for quality.

    Labels of one fifth of the documents (by a hash of the id) are held out of
    fitting, so that the scores can be checked on them.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    model = fit_quality(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return with_quality(documents, model).select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
