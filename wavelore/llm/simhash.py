"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints at most ``d`` bits apart agree in one of ``d + 1`` parts, so each
is sent to one bucket per part and compared within its buckets through a
Gray-order index.  A bucket with very many fingerprints is divided by the same
rule over the bits that are still free, which loses no pair.  Buckets return a
tree of links instead of all pairs; connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wavelore.llm.components import connected_components
from wavelore.llm.gray_index import GrayIndex, forest
from wavelore.llm.lineage import checkpointed

#: Words in a shingle and bits by which near duplicates may differ.
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

#: Fingerprints in a bucket beyond which it is divided.
MAX_BUCKET = 2048


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: each bit as in most shingle hashes; 0 for texts without words.

    Words are split at ASCII white space, ASCII letters lower-cased.  Fewer than
    ``size`` words make one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        hashes = [digest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-size] + 1])
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(octets), 4096):
        ones += np.unpackbits(octets[start : start + 4096], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def _parts(free: int, count: int) -> list[int]:
    """Deal the set bits of ``free`` into ``count`` masks of neighbouring bits."""
    bits = [b for b in range(64) if free >> b & 1]
    cuts = [round(k * len(bits) / count) for k in range(count + 1)]
    return [sum(1 << b for b in bits[a:z]) for a, z in zip(cuts, cuts[1:]) if z > a]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links_within_buckets(limit: int):
    """A ``mapInPandas`` function over rows sorted by bucket, for links at most ``limit`` bits long."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        buckets = np.unique(rows[["fixed", "value"]].to_numpy(), axis=0, return_inverse=True)[1].reshape(-1)
        codes = rows["code"].to_numpy()
        root = forest(len(codes), GrayIndex(buckets, codes.view(np.uint64)).pairs(limit))
        linked = root != np.arange(len(codes))
        return pd.DataFrame({"a": codes[linked], "b": codes[root[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            last = waiting.iloc[-1]
            unfinished = (waiting["fixed"] == last["fixed"]) & (waiting["value"] == last["value"])
            if not unfinished.all():
                yield links(waiting[~unfinished])
                waiting = waiting[unfinished]
        if len(waiting):
            yield links(waiting)

    return run


def near_fingerprints(codes: DataFrame, limit: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``code`` at most ``limit`` bits apart.

    Two such values are linked directly or through others as near.  Each
    division of a large bucket fixes more bits, so that after a few none can
    hold more than ``max_bucket`` distinct values.
    """
    value = F.col("code").bitwiseAND(F.col("fixed"))
    masks = _parts((1 << 64) - 1, limit + 1)
    rows = codes.select("code", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("fixed"))
    finished = []
    while True:
        rows = rows.withColumn("value", value)
        large = checkpointed(
            rows.groupBy("fixed", "value").count().where(F.col("count") > max_bucket).select("fixed", "value")
        )
        if large.isEmpty():
            finished.append(rows)
            break
        finished.append(rows.join(large, ["fixed", "value"], "left_anti").select("code", "fixed", "value"))
        masks = [r["fixed"] % (1 << 64) for r in large.select("fixed").distinct().collect()]
        narrower = {m: [m | p for p in _parts(~m & (1 << 64) - 1, limit + 1)] for m in masks}
        choice = F.create_map(
            *(F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x))
              for m, group in narrower.items() for x in (_signed(m), [_signed(n) for n in group]))
        )
        rows = rows.join(large, ["fixed", "value"], "left_semi").select(
            "code", F.explode(choice[F.col("fixed")]).alias("fixed")
        )
    everything = finished[0]
    for part in finished[1:]:
        everything = everything.unionByName(part)
    return (
        everything.repartition("fixed", "value")
        .sortWithinPartitions("fixed", "value")
        .mapInPandas(_links_within_buckets(limit), "a long, b long")
    )


def near_duplicates(documents: DataFrame, limit: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and component of each document, one row per row of ``documents``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (long) and
    ``component_id``, the smallest id of all documents that are linked with
    this one, itself included; NULL if none of them has an id.  NULL and empty
    texts share fingerprint 0.
    """
    rows = checkpointed(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text").alias("fingerprint"))
    )
    codes = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(codes.select(F.col("fingerprint").alias("code")), limit))
    labelled = codes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(labelled.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def without_near_duplicates(documents: DataFrame, limit: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Where rows repeat that id, or no row of the group has one, the text with
    the smallest hash stays, once.
    """
    found = near_duplicates(documents, limit)
    kept = (
        found.groupBy(
            F.col("component_id").isNull().alias("unnamed"), F.coalesce("component_id", "fingerprint").alias("group")
        )
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
        .select(F.xxhash64("kept.doc_id", "kept.text_hash").alias("kept_key"))
    )
    key = "kept_key"
    while key in documents.columns:
        key += "_"
    # Rows that repeat an id and a text meet at the key, so that finding them needs no further exchange.
    return (
        documents.withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
        .join(kept.select(F.col("kept_key").alias(key)), key, "left_semi")
        .dropDuplicates([key, "doc_id", "text"])
        .drop(key)
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document of a corpus and group those a few bits apart."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
