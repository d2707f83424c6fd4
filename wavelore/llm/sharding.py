"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so that equal texts lie side by
side and mostly share a shard.  A sample in which each document counts by its
size gives the quantiles at which the order is cut into many small ranges; a
range that comes out overfull is cut again at the sampled keys within it.
Exact sizes of the ranges then decide which run of ranges makes a shard.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelore.llm.lineage import checkpointed

#: Ranges per shard, and sampled keys per range.
RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 8

#: Bytes that a document takes besides its text.
RECORD_BYTES = 16


@dataclass(frozen=True)
class ShardPlan:
    """Range boundaries in key order and, for each range, its shard and the documents before it there."""

    bounds: list[tuple[int, int, int]]
    shard: list[int]
    before: list[int]


#: What documents are ordered by; the row's number parts those that are equal in text and id.
KEY = ("text_hash", "id", "row")


def _keyed(documents: DataFrame, *columns: str) -> DataFrame:
    """The given columns, the size and the key of each document."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        *columns,
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )


def _range_of(bounds: list[tuple[int, int, int]]):
    @F.pandas_udf("int")
    def place(text_hash: pd.Series, doc_id: pd.Series, row: pd.Series) -> pd.Series:
        keys = zip(text_hash.tolist(), doc_id.tolist(), row.tolist())
        return pd.Series([bisect.bisect_right(bounds, key) for key in keys], dtype="int32")

    return place(*KEY)


def _sizes(keys: DataFrame, bounds: list[tuple[int, int, int]]) -> np.ndarray:
    """Bytes and documents of each range."""
    rows = keys.groupBy(_range_of(bounds).alias("range")).agg(F.sum("size"), F.count("*")).collect()
    sizes = np.zeros((len(bounds) + 1, 2), dtype=np.int64)
    for place, size, count in rows:
        sizes[place] = size, count
    return sizes


def plan_shards(keys: DataFrame, shards: int) -> ShardPlan:
    """Choose ranges and their shards for rows with a key and ``size``.

    The driver holds the sample, about ``shards`` x 1024 keys, and the sizes of
    the ranges.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    chance = F.pmod(F.xxhash64(F.lit("sample"), *KEY), F.lit(1 << 40)) / float(1 << 40)
    sample = sorted(map(tuple, keys.where(chance < F.col("size") * rate).select(*KEY).collect()))
    step = max(1, len(sample) // ranges)
    bounds = sorted(set(sample[step::step]))
    target = total / ranges
    overfull = {k for k, (size, count) in enumerate(_sizes(keys, bounds)) if size > 2 * target and count > 1}
    if overfull:
        bounds = sorted({*bounds, *(key for key in sample if bisect.bisect_right(bounds, key) in overfull)})
    sizes = _sizes(keys, bounds)
    middles = sizes[:, 0].cumsum() - sizes[:, 0] / 2
    shard = np.minimum((middles * shards / max(total, 1)).astype(int), shards - 1)
    counts = sizes[:, 1].cumsum() - sizes[:, 1]
    first = counts[np.searchsorted(shard, shard)]
    return ShardPlan(bounds, shard.tolist(), (counts - first).tolist())


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row.

    Sizes are the UTF-8 bytes of the text plus 16; NULL texts have no bytes.
    Slots number the documents of a shard from 0 without gaps, in the order of
    text hash and id.  Rows equal in both are dealt over shards like any others.
    """
    keys = checkpointed(_keyed(documents, "doc_id"))
    plan = plan_shards(keys, shards)
    table = keys.sparkSession.createDataFrame(
        list(zip(range(len(plan.shard)), plan.shard, plan.before)), "range int, shard int, before long"
    )
    order = Window.partitionBy("range").orderBy(*KEY)
    return (
        keys.withColumn("range", _range_of(plan.bounds))
        .withColumn("place", F.row_number().over(order) - 1)
        .join(F.broadcast(table), "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write whole documents as Parquet, one folder ``shard=<n>`` per shard.

    ``path`` must not exist yet.  Large shards are written by several tasks.
    All columns are kept, but for one named ``shard``, which is replaced.
    """
    plan = plan_shards(checkpointed(_keyed(documents)), shards)
    shard_of = F.array(*map(F.lit, plan.shard))
    whole = documents.select("doc_id", "text", F.struct("*").alias("document"))
    (
        _keyed(whole, "document")
        .select("document.*", F.get(shard_of, _range_of(plan.bounds)).alias("number"))
        .drop("shard")
        .withColumnRenamed("number", "shard")
        .hint("rebalance", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document of a corpus into one of 40 shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return shard_documents(documents, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
