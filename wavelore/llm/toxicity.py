"""Toxic passages by maximum-scoring segments.

Every word gets the log of how much more often toxic documents hold it, or its
longest known stem, than clean ones, shrunk by a Dirichlet prior in proportion
to the term's overall frequency, less a fixed cost per word.  Stems let
inflected forms count that no labelled text holds.  Runs of words that add up to more
than any run around them are the maximal segments of a text; one linear scan
finds them all.  The chance that a clean text of the same length holds a
segment of such a score follows an extreme-value law, and a document's
evidence is the sum over its significant segments, or its best one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.training import in_fold, labelled_texts, without_near_copies

#: Labelled documents used for fitting, at most.
MAX_TRAINING_ROWS = 40_000

#: ASCII letters in lower case, digits as they are, other ASCII bytes as blanks.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

WORD = re.compile(rb"\S+")

#: Bytes in a stem, longest first.
STEMS = (7, 6, 5, 4)


def folded_words(text: str | None) -> list[bytes]:
    """A text's words without case and ASCII punctuation; none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


def maximal_segments(scored: Iterable[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring runs as ``(first, last, score)`` word positions.

    ``scored`` holds the words whose score differs from ``-cost``, as
    ``(position, score)`` in order.  Each run found is stacked with the running
    total before and after it and merged leftwards while that raises its score.
    Beside each run stands the last one that starts from a lower total; the
    runs between are passed over, so that the scan takes linear time.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, following = 0.0, 0
    for position, score in scored:
        total -= cost * (position - following)
        before, total, following = total, total + score, position + 1
        if score <= 0:
            continue
        first, k = position, len(found) - 1
        while k >= 0:
            start, top, begin, _, lower = found[k]
            if start < before:
                if top >= total:
                    break
                before, first = start, begin
                del found[k:]
            k = lower
        found.append((before, total, first, position, k))
    return [(first, last, after - before) for before, after, first, last, _ in found]


def word_terms(word: bytes) -> list[bytes]:
    """A word and its stems, longest first."""
    return [word, *(word[:n] for n in STEMS if n < len(word))]


class WordScores(dict):
    """Log odds of words by their longest known term, filled as words come up; None where no term is known."""

    def __init__(self, terms: dict[bytes, float], most: int = 500_000):
        super().__init__()
        self.terms, self.most = terms, most

    def __missing__(self, word: bytes) -> float | None:
        score = next((self.terms[t] for t in word_terms(word) if t in self.terms), None)
        if len(self) >= self.most:
            self.clear()
        self[word] = score
        return score

    def __reduce__(self):
        return WordScores, (self.terms, self.most)


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, extreme-value parameters, and the share of toxic texts by evidence."""

    scores: WordScores
    cost: float
    decay: float = 1.0
    scale: float = 1.0
    evidences: tuple[float, ...] = (0.0,)
    shares: tuple[float, ...] = (0.0,)
    significance: float = 0.05

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        found = map(self.scores.__getitem__, words)
        return maximal_segments([(i, s - self.cost) for i, s in enumerate(found) if s is not None], self.cost)

    def judged(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """The segments as ``(first, last, chance)``: the chance of such a score in a clean text of this length."""
        length = self.scale * len(words)
        return [
            (first, last, max(-math.expm1(-length * math.exp(-self.decay * score)), 1e-12))
            for first, last, score in self.segments(words)
        ]

    def evidence(self, judged: list[tuple[int, int, float]]) -> float:
        """Sum of -log chance over the significant segments, or that of the best one if none is."""
        chances = [chance for _, _, chance in judged]
        significant = [chance for chance in chances if chance <= self.significance]
        return -sum(map(math.log, significant or [min(chances, default=1.0)]))

    def probability(self, evidence: float) -> float:
        """Share of toxic texts at this evidence, tilted a little so that more evidence always scores higher."""
        return 0.99 * float(np.interp(evidence, self.evidences, self.shares)) + 0.01 * evidence / (1.0 + evidence)


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of toxic and clean documents of a partition that hold each term."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update({t for w in set(folded_words(text)) for t in word_terms(w)})
    terms = list(counts[0] | counts[1])
    yield pd.DataFrame(
        {"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]}
    )


def term_log_odds(texts: DataFrame, prior: float = 10.0, min_evidence: float = 30.0) -> dict[bytes, float]:
    """Log odds of the terms that toxic and clean documents hold unequally beyond chance.

    ``texts`` holds ``text`` and ``label``.  ``prior`` is the number of
    documents that the Dirichlet prior weighs in each class, dealt to the terms
    by their frequency over both.  ``min_evidence`` is the least likelihood
    ratio statistic; 30 is passed by chance once in about 20 million terms.
    """
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    share = (F.col("toxic") + F.col("clean")) / F.lit(float(toxic + clean))
    a, b = F.col("toxic") + prior * share, F.col("clean") + prior * share
    odds = F.log(a / (toxic + prior - a + 1.0)) - F.log(b / (clean + prior - b + 1.0))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (
        part(F.col("toxic"), toxic * share)
        + part(F.col("clean"), clean * share)
        + part(toxic - F.col("toxic"), toxic * (1 - share))
        + part(clean - F.col("clean"), clean * (1 - share))
    )
    rows = (
        texts.mapInPandas(_document_counts, "term binary, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("term", odds.alias("odds"), evidence.alias("evidence"))
        .where(F.col("evidence") >= min_evidence)
        .collect()
    )
    return {bytes(r["term"]): r["odds"] for r in rows}


def _decay(hits: np.ndarray, words: int, cost: float) -> float:
    """Positive root of the mean of exp(x * score) = 1 over the words of clean texts."""
    excess = lambda x: (np.exp(x * (hits - cost)).sum() + (words - len(hits)) * math.exp(-x * cost)) / words - 1.0
    low, high = 1e-3, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def _rising_shares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of ones as a rising function of ``x``: points between which to interpolate.

    Neighbouring values are pooled until shares rise (isotonic regression);
    each pool counts one document more, at the overall share.
    """
    values, at = np.unique(x, return_inverse=True)
    overall = (y.sum() + 0.5) / (len(y) + 1.0)
    pools: list[tuple[float, float, float, float]] = []
    for value, ones, count in zip(values, np.bincount(at, y), np.bincount(at)):
        low, high = value, value
        while pools and pools[-1][2] / pools[-1][3] >= ones / count:
            low, _, more_ones, more = pools.pop()
            ones, count = ones + more_ones, count + more
        pools.append((low, high, ones, float(count)))
    ends = np.array([end for low, high, _, _ in pools for end in (low, high)])
    shares = np.repeat([(ones + overall) / (count + 1.0) for _, _, ones, count in pools], 2)
    return ends, np.maximum.accumulate(shares)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, cost: float = 1.0
) -> ToxicityModel:
    """Learn term scores and their calibration from at most ``max_rows`` labelled documents.

    ``labels`` holds ``doc_id`` and ``label`` (1: toxic).  Copies and near
    copies of a text count once, or their chance words would look toxic.  Terms of
    one half are judged on the other to calibrate; the model's come from both.  With labels of one class only, no word scores and every
    text gets the same probability.
    """
    texts = without_near_copies(labelled_texts(documents, labels, max_rows))
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    scores = WordScores(term_log_odds(texts.where(half == 0).select("text", "label")))
    draft = ToxicityModel(scores, cost)

    @F.pandas_udf("struct<words: long, top: double, hits: array<double>>")
    def scan(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            words = folded_words(text)
            hits = [s for s in map(draft.scores.__getitem__, words) if s is not None]
            rows.append((len(words), max((s for _, _, s in draft.segments(words)), default=0.0), hits))
        return pd.DataFrame(rows, columns=["words", "top", "hits"])

    seen = texts.where(half == 1).select("text", "label", scan("text").alias("seen"))
    clean = seen.where("label = 0").select("seen.*").toPandas()
    words = int(clean["words"].sum())
    if not scores.terms or not words:
        return ToxicityModel(WordScores({}), cost, shares=(float(texts.agg(F.avg("label")).first()[0] or 0.0),))
    hits = np.concatenate([*clean["hits"], [max(scores.terms.values())]]).astype(float)
    decay = _decay(hits, words, cost)
    # The length times exp(-decay * score) of each clean text is exponentially distributed with rate `scale`.
    scale = len(clean) / float((clean["words"] * np.exp(-decay * clean["top"])).sum())
    scaled = ToxicityModel(scores, cost, decay, scale)

    @F.pandas_udf("double")
    def evidence(column: pd.Series) -> pd.Series:
        return pd.Series([scaled.evidence(scaled.judged(folded_words(t))) for t in column], dtype=float)

    points = texts.where(half == 1).select(evidence("text").alias("x"), "label").toPandas()
    evidences, shares = _rising_shares(points["x"].to_numpy(), points["label"].to_numpy(dtype=float))
    terms = term_log_odds(texts.select("text", "label"))
    return ToxicityModel(WordScores(terms), cost, decay, scale, tuple(evidences), tuple(shares))


def passage_bounds(text: str, segments: list[tuple[int, int, float]]) -> list[dict]:
    """Segments as character ranges (end exclusive) of the text."""
    if not segments:
        return []
    data = text.encode("utf-8", "replace")
    spans = [m.span() for m in WORD.finditer(data.translate(FOLDED))]
    place = lambda byte: len(data[:byte].decode("utf-8", "replace"))
    return [{"start": place(spans[a][0]), "end": place(spans[b][1]), "chance": c} for a, b, c in segments]


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add a struct with each whole text's ``score`` and its toxic ``passages``.

    Passages are character ranges with the chance of such a segment in a clean
    text.  All rows and other columns stay; NULL and empty texts have no
    passage and the lowest score.
    """

    @F.pandas_udf("struct<score: double, passages: array<struct<start: int, end: int, chance: double>>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            judged = model.judged(folded_words(text))
            passages = [x for x in judged if x[2] <= model.significance]
            rows.append((model.probability(model.evidence(judged)), passage_bounds(text or "", passages)))
        return pd.DataFrame(rows, columns=["score", "passages"])

    return documents.withColumn(column, judge(F.col("text")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a corpus for toxicity and mark the passages found.

    Labels of one quarter of the documents (by a hash of the id) are held out
    of fitting, so that the scores can be checked on them.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 4, 2))
    model = fit_toxicity(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return with_toxicity(documents, model).select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
        "toxicity.passages",
    )
