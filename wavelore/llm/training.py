"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text leaves ``fold`` on division by ``folds``; False for NULL ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1).  Rows are chosen by a
    hash of their id, so the choice is the same at every run.  NULL labels are
    ignored; an id labelled twice counts as 1 if any label is 1; of repeated
    document ids one text is used.  The chosen ids are broadcast: at most
    ``max_rows`` pairs of numbers.
    """
    chosen = (
        labels.where("label IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id"])
    )


def shingle_minima(text: str | None, words: int = 5) -> list[int]:
    """Least values of three hashes over a text's word shingles; near copies share most of them."""
    codes = np.array([zlib.crc32(w) for w in (text or "").encode("utf-8", "replace").lower().split()], dtype=np.uint64)
    if len(codes) < words:
        codes = np.concatenate([codes, np.zeros(words - len(codes), dtype=np.uint64)])
    count = len(codes) - words + 1
    shingles = np.zeros(count, dtype=np.uint64)
    for k in range(words):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count]
    shingles ^= shingles >> np.uint64(29)
    return [int((shingles * np.uint64(m) >> np.uint64(1)).min()) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def without_near_copies(texts: DataFrame) -> DataFrame:
    """One of each group of near copies in a bounded sample with ``doc_id`` and ``text``.

    Texts that share any of three least shingle hashes count as copies.  Ids
    and hashes of the sample, not its texts, are compared on the driver.
    """

    @F.pandas_udf("array<long>")
    def minima(column: pd.Series) -> pd.Series:
        return pd.Series([shingle_minima(t) for t in column])

    rows = texts.select("doc_id", minima("text").alias("m")).toPandas().sort_values("doc_id")
    for k in range(3):
        rows = rows[~rows["m"].str[k].duplicated()]
    kept = texts.sparkSession.createDataFrame([(int(i),) for i in rows["doc_id"]], "doc_id long")
    return texts.join(F.broadcast(kept), "doc_id", "left_semi")
