"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over a text's bytes; the strongest response
of each filter in a window goes into a softmax over the languages.  A filter
is a table of weights by place and byte, so a response is a sum of looked-up
rows.  The network is trained on labelled texts and applied to whole texts,
window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.training import in_fold

#: Bytes in a window; shorter ones are filled with zeros.
WINDOW = 256

#: Widths of the filters, and filters of each width.
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Windows whose responses are held at a time.
BLOCK = 512

#: Labelled texts of each language used for training, on average at most, and windows taken from each.
TEXTS_PER_LANGUAGE = 3_000
WINDOWS_PER_TEXT = 3

#: The language of texts without letters.
UNDETERMINED = "und"


def text_bytes(text: str | None) -> bytes:
    """UTF-8 with ASCII letters lower-cased."""
    return (text or "").encode("utf-8", "replace").lower()


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, one row each, and the number of windows per text; an empty text has one."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), counts


class ByteNetwork:
    """Filter tables ``(width, 256, filters)`` by width, and the softmax layer over their responses."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype("f4") for width in WIDTHS]
        self.output = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype("f4")

    def responses(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter, at least zero, with a constant one; on request also where it was."""
        strongest, found = [], []
        for table in self.tables:
            ends = windows.shape[1] - len(table) + 1
            sums = table[0][windows[:, :ends]]
            for k in range(1, len(table)):
                sums += table[k][windows[:, k : k + ends]]
            if places:
                found.append(sums.argmax(axis=1))
            strongest.append(np.maximum(sums.max(axis=1), 0))
        return np.column_stack([*strongest, np.ones(len(windows), dtype="f4")]), found

    def softmax(self, responses: np.ndarray) -> np.ndarray:
        logits = responses @ self.output
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss for each table and the output layer."""
        responses, places = self.responses(windows, places=True)
        error = self.softmax(responses)
        error[np.arange(len(targets)), targets] -= 1
        error /= len(targets)
        back = (error @ self.output.T) * (responses > 0)
        rows, columns = np.arange(len(windows))[:, None], np.arange(FILTERS)
        result = []
        for n, (table, place) in enumerate(zip(self.tables, places)):
            slope = np.zeros_like(table)
            for k in range(len(table)):
                np.add.at(slope[k], (windows[rows, place + k], columns), back[:, n * FILTERS : (n + 1) * FILTERS])
            result.append(slope)
        return [*result, responses.T @ error]

    def train(self, windows: np.ndarray, targets: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 5) -> None:
        """Fit by Adam on random windows, each language equally often; half of them are cut short, as short texts are."""
        rng = np.random.default_rng(seed)
        members = [np.flatnonzero(targets == c) for c in range(len(self.languages))]
        parameters = [*self.tables, self.output]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.concatenate([m[rng.integers(len(m), size=-(-batch // len(members)))] for m in members])
            sample = windows[chosen].copy()
            cut = np.where(rng.random(len(sample)) < 0.5, rng.integers(8, WINDOW, len(sample)), WINDOW)
            sample[np.arange(WINDOW) >= cut[:, None]] = 0
            for p, g, m, s in zip(parameters, self.gradients(sample, targets[chosen]), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Mean chance of each language over all windows of each text, by the bytes that they hold."""
        total = np.zeros((len(texts), len(self.languages)))
        start = 0
        while start < len(texts):
            end, size = start + 1, len(texts[start])
            while end < len(texts) and size + len(texts[end]) < BLOCK * WINDOW:
                size += len(texts[end])
                end += 1
            windows, counts = windows_of(texts[start:end])
            owner = np.repeat(np.arange(start, end), counts)
            for k in range(0, len(windows), BLOCK):
                part = windows[k : k + BLOCK]
                weighted = self.softmax(self.responses(part)[0]) * np.maximum((part != 0).sum(axis=1), 1)[:, None]
                np.add.at(total, owner[k : k + BLOCK], weighted)
            start = end
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def training_windows(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> pd.DataFrame:
    """``lang`` and ``window``: windows spread over whole texts of a bounded sample.

    Texts are chosen by a hash of their id, at a rate that leaves about
    ``per_language`` of each language.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    rates = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("rate"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                windows, counts = windows_of([text_bytes(text)])
                chosen = np.unique(np.linspace(0, counts[0] - 1, WINDOWS_PER_TEXT).astype(int))
                rows += [(lang, windows[i].tobytes()) for i in chosen]
            yield pd.DataFrame(rows, columns=["lang", "window"])

    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return known.join(F.broadcast(rates), "lang").where(draw < F.col("rate")).select("lang", "text").mapInPandas(cut, "lang string, window binary").toPandas()


def fit_languages(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a bounded sample of documents with ``doc_id``, ``text`` and ``lang``; None without any."""
    rows = training_windows(documents, per_language).sort_values(["lang", "window"])
    if rows.empty:
        return None
    targets, languages = pd.factorize(rows["lang"])
    network = ByteNetwork(list(languages))
    network.train(np.frombuffer(b"".join(rows["window"]), dtype=np.uint8).reshape(-1, WINDOW), targets)
    return network


def with_language(documents: DataFrame, network: ByteNetwork | None, language: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the most likely language of each whole text and its chance, in columns of the given names.

    Texts that are NULL or have no letter get ``und`` and 0, as does every
    text if nothing was learnt.  All rows stay, repeated ones too, and so do
    all columns with other names.
    """
    if network is None:
        return documents.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        chances = network.chances([text_bytes(t) for t in texts])
        best = chances.argmax(axis=1)
        return pd.DataFrame({"lang": np.array(network.languages, dtype=object)[best], "score": chances[np.arange(len(best)), best]})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = predict(F.col("text"))
    return documents.withColumns(
        {
            language: F.when(lettered, found["lang"]).otherwise(UNDETERMINED),
            score: F.when(lettered, found["score"]).otherwise(0.0),
        }
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of a corpus.

    One fifth of the documents (by a hash of the id) is held out of training,
    so that the predictions can be checked on them.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = in_fold("doc_id", 5, 0)
    network = fit_languages(documents.where(~held_out))
    predicted = with_language(documents.select("doc_id", "text"), network, "lang_pred", "score")
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
