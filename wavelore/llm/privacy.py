"""Removal of personal data and of terms that give it away, in Spark SQL alone.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Words near them can reveal them all the same: where a word comes up almost
only beside one address, reading the word tells the address.  Co-occurrence
over the corpus measures this as the share of an entity's information that a
word discloses; words above a limit are replaced too, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.lineage import stored

#: Patterns by kind.  Possessive repeats and the look-behinds keep matching linear on long runs; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A character without which a kind can't occur.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}

DIGITS = "regexp_replace(hit, '[^0-9]', '')"
DOUBLED = "(2 * cast(substr(d, -i, 1) AS int))"
LUHN = (
    f"transform(array({DIGITS}), d -> aggregate(sequence(1, length(d)), 0L, (n, i) -> n + "
    f"if(i % 2 = 1, cast(substr(d, -i, 1) AS int), {DOUBLED} div 10 + {DOUBLED} % 10)) % 10 = 0)[0]"
)

#: Conditions on a match, ``hit``; one that fails is dropped whole.
CONDITIONS = {
    "email": "true",
    "ip": "forall(split(hit, '[.]'), p -> length(ltrim('0', p)) <= 3 AND cast(right(p, 4) AS int) <= 255)",
    "card": f"length({DIGITS}) BETWEEN 13 AND 19 AND {LUHN}",
    "phone": f"length({DIGITS}) BETWEEN 9 AND 15",
}

WORDS = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

#: Words on each side of an entity that count as its surroundings.
NEARBY = 5

#: Least share of an entity's information that a revealing word discloses, and passages that must show it.
DISCLOSURE = 0.8
LEAST_PASSAGES = 3

SPANS = "array<struct<kind: string, start: int, end: int>>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spans_sql(kind: str, pattern: str, condition: str, text: str = "text") -> str:
    """SQL for the matches of a pattern as character ranges.

    The text between matches and the matches themselves, both found by the
    pattern, give each match's place by their lengths.
    """
    q = _quoted(pattern)
    found = f"struct(split({text}, {q}) AS between, regexp_extract_all({text}, {q}, 0) AS hits)"
    start = "s.at + length(f.between[i])"
    end = f"{start} + length(f.hits[i])"
    added = f"array(named_struct('kind', '{kind}', 'start', {start}, 'end', {end}))"
    kept = f"if(transform(array(f.hits[i]), hit -> {condition})[0], concat(s.spans, {added}), s.spans)"
    none = f"cast(array() AS {SPANS})"
    return (
        f"transform(array({found}), f -> if(size(f.hits) = 0, {none}, aggregate(sequence(0, size(f.hits) - 1), "
        f"named_struct('at', 0, 'spans', {none}), (s, i) -> named_struct('at', {end}, 'spans', {kept}), s -> s.spans)))[0]"
    )


def with_personal_data(documents: DataFrame, column: str = "found") -> DataFrame:
    """Add the spans of each kind in each whole text, by kind and then start; none for NULL."""
    text = "coalesce(text, '')"
    parts = []
    for kind, pattern in PATTERNS.items():
        spans = spans_sql(kind, pattern, CONDITIONS[kind], text)
        sign = f"contains({text}, '{SIGNS[kind]}')" if kind in SIGNS else f"{text} RLIKE '[0-9]'"
        parts.append(f"if({sign}, {spans}, cast(array() AS {SPANS}))")
    return documents.withColumn(column, F.expr(f"concat({', '.join(parts)})"))


def _folded(word: str) -> str:
    return f"regexp_replace(lower({word}), '^[^\\\\p{{L}}\\\\p{{N}}]+|[^\\\\p{{L}}\\\\p{{N}}]+$', '')"


def _distinct_terms(text: str) -> Column:
    words = f"split({text}, {_quoted(BLANKS)})"
    return F.explode(F.expr(f"array_distinct(transform({words}, w -> {_folded('w')}))"))


def revealing_terms(
    found: DataFrame, disclosure: float = DISCLOSURE, least_passages: int = LEAST_PASSAGES
) -> DataFrame:
    """Words, as ``term``, that disclose a protected entity.

    ``found`` holds ``text`` and its spans.  A passage is an entity with five
    words on each side; passages that share all of these, as in copies, count once.  With ``N``
    documents, a word in ``t`` of them, an entity in ``e`` passages and both in
    ``n``, the word discloses ``log(n N / (e t)) / log(N / e)`` of the entity's
    information: 1 if it occurs beside that entity alone.
    """
    split = lambda text: f"array_remove(split({text}, {_quoted(BLANKS)}), '')"

    def nearest(side: str, part: str) -> str:
        """The words of one side, from the 400 characters beside the entity if they hold enough whole words."""
        near = split(part.format(side))
        return f"if(length({side}) <= 400 OR size({near}) > {NEARBY}, {near}, {split(side)})"

    before = f"reverse(slice(reverse({nearest('left(text, x.start)', 'right({}, 400)')}), 1, {NEARBY}))"
    after = f"slice({nearest('substr(text, x.end + 1)', 'left({}, 400)')}, 1, {NEARBY})"
    passages = (
        found.where(F.size("found") > 0)
        .select("text", F.explode("found").alias("x"))
        .selectExpr(
            "lower(substr(text, x.start + 1, x.end - x.start)) AS entity",
            f"{before} AS before",
            f"{after} AS after",
        )
        .distinct()
        .withColumn("words", F.expr("concat(before, after)"))
    )
    entities = passages.groupBy("entity").agg(F.count("*").alias("e")).where(F.col("e") >= least_passages)
    pairs = stored(
        passages.join(entities, "entity")
        .select("entity", "e", F.explode(F.expr(f"array_distinct(transform(words, w -> {_folded('w')}))")).alias("term"))
        .where("length(term) > 1")
        .groupBy("entity", "e", "term")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_passages)
    )
    if pairs.isEmpty():
        return pairs.select("term")
    total = found.count()
    spread = (
        found.select(_distinct_terms("text").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("t"))
    )
    share = F.log(F.col("n") * total / (F.col("e") * F.greatest("t", "n"))) / F.log(F.greatest(total / F.col("e"), F.lit(1.001)))
    return stored(pairs.join(spread, "term").where(share >= disclosure).select("term").distinct())


def with_revealing_spans(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Append to ``found`` the spans of revealing terms, as kind ``term``.

    Texts that hold such terms are looked up by a hash of the text; others
    pass unchanged.  ``terms`` comes from ``revealing_terms``.
    """
    if terms.isEmpty():
        return found
    held = stored(
        found.select(F.xxhash64("text").alias("held_by"), _distinct_terms("text").alias("term"))
        .join(terms, "term")
        .groupBy("held_by")
        .agg(F.collect_set("term").alias("held_terms"))
    )
    spans = spans_sql("term", WORDS, f"array_contains(held_terms, {_folded('hit')})")
    return (
        found.join(held, F.xxhash64(found["text"]) == held["held_by"], "left")
        .withColumn("found", F.expr(f"if(held_terms IS NULL, found, concat(found, {spans}))"))
        .drop("held_by", "held_terms")
    )


def sanitised_sql(text: str = "text", spans: str = "found") -> str:
    """SQL for a text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    step = (
        "(s, x) -> if(x.start < s.at, named_struct('at', greatest(s.at, x.end), 'done', s.done), "
        f"named_struct('at', x.end, 'done', concat(s.done, substr({text}, s.at + 1, x.start - s.at), '<', upper(x.kind), '>')))"
    )
    ordered = f"array_sort({spans}, (a, b) -> if(a.start = b.start, b.end - a.end, a.start - b.start))"
    return (
        f"if(size({spans}) = 0, {text}, aggregate({ordered}, named_struct('at', 0, 'done', ''), {step}, "
        f"s -> concat(s.done, substr({text}, s.at + 1))))"
    )


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with personal data and revealing terms replaced by their kinds.

    All rows and columns stay as they are, whatever their names; NULL texts stay NULL.
    """
    found = with_personal_data(documents.select("text", F.struct("*").alias("row")))
    replaced = with_revealing_spans(found, revealing_terms(found))
    return replaced.select(*(F.expr(sanitised_sql()).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data and the revealing terms of every document of a corpus."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = with_personal_data(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    base = "filter(found, x -> x.kind <> 'term')"
    return with_revealing_spans(found, revealing_terms(found)).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"),
    )
