"""Document fingerprints by one-permutation MinHash, in Spark SQL alone.

Every shingle of a text is hashed once.  The hash's high bits choose one of
256 bins, each of which keeps its least hash.  An empty bin borrows from
another: it probes bins in an order of its own until one is filled, the same
way for every text, so that the share of equal bins still estimates the
Jaccard similarity of two texts' shingles.  Only the low 8 bits of each bin
are stored, and the estimate is corrected for their chance agreements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

#: Bins, as many as the high byte of a hash has values, and stored bits of each.
BINS = 256
BITS = 8

#: Bins that an empty bin probes before it ranks all filled ones.
PROBES = 4

#: Text that one range of neighbouring documents holds at most, up to the given number of ranges.
RANGE_BYTES = 64 << 20
LEAST_RANGES, MOST_RANGES = 200, 20_000


def _bound(value: str, name: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def fingerprint_sql(text: str) -> str:
    """SQL for the packed fingerprint of a text: 32 longs of 8 bins each.

    NULL counts as empty.  Fewer than 5 words make one shingle, also none.
    """
    words = f"array_remove(split(lower(coalesce({text}, '')), '[\\\\x20\\\\x09-\\\\x0D]+'), '')"
    shingle = ", ".join(f"get(w, i + {k})" for k in range(SHINGLE_WORDS))
    hashes = _bound(
        f"transform({words}, x -> xxhash64(x))",
        "w",
        f"sort_array(transform(sequence(0, greatest(size(w) - {SHINGLE_WORDS}, 0)), i -> xxhash64({shingle})))",
    )
    least = _bound(hashes, "h", "filter(h, (x, i) -> i = 0 OR shiftright(x, 56) <> shiftright(h[i - 1], 56))")
    gap = "shiftright(x, 56) - if(i = 0, -129, shiftright(m[i - 1], 56)) - 1"
    slots = (
        f"concat(flatten(transform(m, (x, i) -> concat(array_repeat(cast(NULL AS bigint), cast({gap} AS int)), array(x)))),"
        " array_repeat(cast(NULL AS bigint), cast(127 - shiftright(m[size(m) - 1], 56) AS int)))"
    )
    probes = ", ".join(f"s[cast(xxhash64(b, {k}) & 255 AS int)]" for k in range(PROBES))
    ranked = "array_min(transform(m, y -> (xxhash64(b, shiftright(y, 56)) & -256) | (y & 255)))"
    filled = f"transform(s, (x, b) -> coalesce(x, {probes}, {ranked}) & 255)"
    packed = " | ".join(f"shiftleft(v[8 * j + {k}], {8 * k})" for k in range(8))
    pack = f"transform(sequence(0, {BINS // 8 - 1}), j -> {packed})"
    return _bound(least, "m", _bound(slots, "s", _bound(filled, "v", pack)))


def likeness_sql(a: str, b: str) -> str:
    """SQL for the estimated Jaccard similarity of two packed fingerprints, 0 to 1."""
    equal = "size(filter(sequence(0, 7), k -> (shiftright(z, 8 * k) & 255) = 0))"
    count = f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, z) -> n + {equal})"
    chance = 2.0**-BITS
    return f"greatest(0D, ({count} / {BINS}D - {chance}D) / {1 - chance}D)"


def hex_of(packed: str) -> Column:
    return F.lower(F.expr(f"array_join(transform({packed}, x -> lpad(hex(x), 16, '0')), '')"))


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` from the next row by ``doc_id``, then text; after the last comes the first.

    Rows are dealt to ranges of ids.  A range also gets the rows with the first
    id of the following one, as guests that only serve to be next.  Rows
    without an id come first.
    """
    lowest = -(2**63)
    rows = documents.withColumn("at", F.coalesce("doc_id", F.lit(lowest)))
    size, first = rows.agg(F.sum(F.octet_length("text")), F.min("at")).first()
    ranges = min(max(LEAST_RANGES, (size or 0) // RANGE_BYTES), MOST_RANGES)
    shares = [k / ranges for k in range(1, ranges)]
    found = rows.agg(F.percentile_approx("at", shares, max(10_000, 10 * ranges))).first()[0] or []
    starts = sorted({s for s in found if s > first})
    known = F.array(*map(F.lit, starts)).cast("array<bigint>")
    own = F.size(F.filter(known, lambda s: s <= F.col("at")))
    guest = lambda place, rank: F.struct(place.cast("int").alias("range"), F.lit(rank).alias("guest"))
    places = F.array_compact(
        F.array(
            guest(own, 0),
            F.when(F.array_contains(known, F.col("at")), guest(own - 1, 1)),
            F.when(F.col("at") == F.lit(first), guest(F.lit(len(starts)), 2)),
        )
    )
    order = Window.partitionBy("place.range").orderBy("place.guest", "at", "text")
    return (
        rows.withColumn("place", F.explode(places))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where("place.guest = 0")
        .drop("place", "at")
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edited text has its last quarter replaced by the start of the next
    document, so that the estimates can be held against known overlaps.
    """
    documents = (
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("packed", F.expr(fingerprint_sql("text")))
    )
    cut = "char_length(text) div 4"
    edited = f"concat(left(text, cast(char_length(text) - {cut} AS int)), left(next_text, cast({cut} AS int)))"
    return (
        with_next(documents, ["text", "packed"])
        .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.expr(edited).alias("edited"), "packed", "next_packed")
        .withColumn("edited_packed", F.expr(fingerprint_sql("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            hex_of("packed").alias("fingerprint"),
            hex_of("edited_packed").alias("edited_fingerprint"),
            F.expr(likeness_sql("packed", "edited_packed")).alias("near_edited"),
            F.expr(likeness_sql("packed", "next_packed")).alias("near_next"),
        )
    )
