"""URL filtering by stated rules and by association rules mined from labels.

Stated rules name a host and the start of a path.  For all other URLs, the
tokens that labelled bad or good URLs combine are mined with FP-growth; rules
with enough support and confidence are found through their rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.lineage import checkpointed

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Labelled URLs that a mined rule must cover, however many there are, and the share of those that it must judge rightly.
MIN_URLS = 20
MIN_CONFIDENCE = 0.8

#: Share of all labelled URLs from which a token is not combined with others, as nearly all hold it.
COMMON_SHARE = 0.98

BLOCK, ALLOW = "block", "allow"


def with_url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for NULL and for URLs without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z
    in lower case; the path from there to ``?``, ``#`` or the end.
    """
    part = lambda k: F.coalesce(F.regexp_extract("url", r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), UPPER, UPPER.lower()), "path": part(2)})


def stated_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or NULL.

    ``rules`` are ``(verdict, host, path)``.  A rule fits its host and all
    subdomains where the URL's path starts with its own.
    """
    choice = None
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        choice = F.when(fits, found) if choice is None else choice.when(fits, found)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if choice is None else choice


def url_tokens() -> Column:
    """Distinct tokens of a URL: scheme, host labels, words of the path and names in the query; numbers are left out."""
    tagged = lambda tag, text, split: F.transform(
        F.filter(F.split(text, split), lambda x: x.rlike("[A-Za-z]")), lambda x: F.concat(F.lit(tag), F.lower(x))
    )
    query = F.regexp_extract("url", r"\?([^#]*)", 1)
    return F.array_sort(
        F.array_distinct(
            F.coalesce(
                F.concat(
                    tagged("scheme:", F.regexp_extract("url", "^([A-Za-z]+)://", 1), ":"),
                    tagged("host:", F.col("host"), "[.]"),
                    tagged("path:", F.col("path"), "[^A-Za-z]+"),
                    tagged("query:", F.regexp_replace(query, "=[^&]*", ""), "&"),
                ),
                F.array().cast("array<string>"),
            )
        )
    )


def mined_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``(tokens, verdict, confidence, support)`` from ``tokens`` and ``verdict`` of labelled URLs.

    Each element of a rule's ``tokens`` lists tokens that always occur together,
    any of which will do.  They are mined as one, or else each of their subsets
    would be a rule.  A rule is dropped where a part of its tokens gives the
    same verdict with no less confidence.
    """
    tag = "verdict:"
    labelled = checkpointed(labelled.select(F.monotonically_increasing_id().alias("url"), "tokens", "verdict"))
    total = max(labelled.count(), 1)
    # Tokens of the same URLs have equal sums of the URLs' hashes.
    groups = checkpointed(
        labelled.select(F.explode("tokens").alias("token"), F.xxhash64("url").cast("decimal(20,0)").alias("hash"))
        .groupBy("token")
        .agg(F.count("*").alias("urls"), F.sum("hash").alias("hashes"))
        .where(F.col("urls") >= min_urls)
        .groupBy("urls", "hashes")
        .agg(F.array_sort(F.collect_list("token")).alias("together"))
        .select("urls", F.col("together")[0].alias("token"), "together")
    )
    is_common = F.col("urls") >= COMMON_SHARE * total
    kept = groups.where(~is_common).select("token", F.col("token").alias("kept"))
    baskets = (
        labelled.select("url", "verdict", F.explode_outer("tokens").alias("token"))
        .join(kept, "token", "left")
        .groupBy("url", "verdict")
        .agg(F.collect_list("kept").alias("items"))
        .select(F.array_append("items", F.concat(F.lit(tag), "verdict")).alias("items"))
    )
    # Half a URL less, as the share is multiplied and rounded up again.
    min_support = min(1.0, (min_urls - 0.5) / total)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(tag)))
        .where(~F.exists("antecedent", lambda x: F.startswith(x, F.lit(tag))))
        .select(
            F.array_sort("antecedent").alias("tokens"),
            F.substring(F.col("consequent")[0], len(tag) + 1, 100).alias("verdict"),
            "confidence",
            "support",
        )
    )
    # A rule is compared with those that lack one of its tokens, which are found by equality.
    shorter = rules.select(
        "tokens", "verdict", "confidence", F.explode(F.transform("tokens", lambda x: F.array_remove("tokens", x))).alias("part")
    )
    known = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("part_confidence"))
    needless = (
        shorter.join(known, ["part", "verdict"]).where("part_confidence >= confidence").select("tokens", "verdict").distinct()
    )
    rules = (
        rules.join(needless, ["tokens", "verdict"], "left_anti")
        .withColumn("token", F.explode("tokens"))
        .join(groups.select("token", "together"), "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.array_sort(F.collect_list("together")).alias("needed"))
        .select(F.col("needed").alias("tokens"), "verdict", "confidence", "support")
    )
    common = [t for r in groups.where(is_common).collect() for t in r["together"]]
    return rules.unionByName(single_host_rule(labelled, common, total, min_urls, min_confidence))


def single_host_rule(labelled: DataFrame, common: list[str], total: int, min_urls: int, min_confidence: float) -> DataFrame:
    """The rule that blocks a host on which nearly all labelled URLs lie, if they are bad; else no row.

    ``common`` holds the tokens of nearly all URLs.  They can't be told apart,
    so a URL must hold them all, at least two parts of a host among them.
    """
    needed = F.array(*(F.array(F.lit(t)) for t in sorted(common))).cast("array<array<string>>")
    holds_all = F.forall(needed, lambda together: F.array_contains("tokens", together[0]))
    bad = F.count_if(F.col("verdict") == BLOCK)
    names_host = F.lit(sum(t.startswith("host:") for t in common) >= 2)
    return (
        labelled.where(names_host & holds_all)
        .agg(F.count("*").alias("urls"), bad.alias("bad"))
        .where((F.col("urls") >= min_urls) & (F.col("bad") >= min_confidence * F.col("urls")))
        .select(
            needed.alias("tokens"),
            F.lit(BLOCK).alias("verdict"),
            (F.col("bad") / F.col("urls")).alias("confidence"),
            (F.col("bad") / total).alias("support"),
        )
    )


def judged_tokens(signatures: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident fitting rule for each distinct ``tokens``; block wins ties.

    Rules are looked up by the element that the fewest URLs hold.  ``mined``
    has the verdict, the URL's tokens that the rule needs, and its confidence.
    """
    spread = signatures.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("urls"))
    rule = ["needed", "verdict", "confidence", "support"]
    anchored = (
        rules.withColumnRenamed("tokens", "needed")
        .withColumn("together", F.explode("needed"))
        .withColumn("token", F.explode("together"))
        .join(spread, "token")
        .groupBy(*rule, "together")
        .agg(F.sum("urls").alias("urls"))
        .groupBy(*rule)
        .agg(F.min_by("together", F.struct("urls", "together")).alias("together"))
        .select(*rule, F.explode("together").alias("token"))
    )
    rank = F.struct("confidence", F.col("verdict") == BLOCK, "support", "needed")
    held = F.array_intersect("tokens", F.flatten("needed")).alias("needed")
    return (
        signatures.withColumn("token", F.explode("tokens"))
        .join(anchored, "token")
        .where(F.forall("needed", lambda together: F.arrays_overlap(together, F.col("tokens"))))
        .groupBy("tokens")
        .agg(F.max_by(F.struct("verdict", held, "confidence"), rank).alias("mined"))
    )


def filter_urls(
    urls: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]], column: str = "judged"
) -> DataFrame:
    """Judge every row of ``urls`` by its ``url``.

    ``labels`` holds ``url`` and ``verdict``.  Adds a struct with ``host``,
    ``path``, ``rule`` (the stated rule, if one fits), ``verdict`` and
    ``mined`` (the mined rule used).  All rows and other columns stay, whatever
    their names; one named ``column`` is replaced.  URLs that no rule fits,
    NULL and empty ones among them, are allowed.
    """
    whole = urls.select("url", F.struct("*").alias("row"))
    parts = with_url_parts(whole).withColumn("tokens", url_tokens()).withColumn("stated", stated_rule(rules))
    labelled = with_url_parts(labels.where("verdict IS NOT NULL").select("url", "verdict")).select(url_tokens().alias("tokens"), "verdict")
    judged = judged_tokens(parts.select("tokens").distinct(), mined_rules(labelled))
    result = F.struct(
        "host",
        "path",
        F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("stated").isNull(), F.col("mined")).alias("mined"),
    )
    kept = [F.col("row").getField(c).alias(c) for c in urls.columns if c != column]
    return parts.join(judged, "tokens", "left").select(*kept, result.alias(column))


RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of a crawl by its URL.

    A page shows the document that its URL numbers; where that document is
    labelled toxic or of low quality, its URL is an example to block, else one
    to allow.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = (
        pages.withColumn("doc_id", F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?([0-9]{1,18})", 1).try_cast("long"))
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
        .select("url", F.when(bad, BLOCK).otherwise(ALLOW).alias("verdict"))
    )
    return filter_urls(pages, labels, RULES).select("page_id", "judged.*")
