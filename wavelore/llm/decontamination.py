"""Documents that hold passages of a benchmark, with few edits or none."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.edit_match import PassageFinder, fold

#: Characters of a passage for each edit that is allowed in it.
CHARS_PER_EDIT = 20

#: Characters that a benchmark item must have, at least, to be told from chance: a document is not dropped for less.
MIN_CHARS = 20

#: Benchmark items searched for at once; more are searched for in further blocks.
BLOCK_ITEMS = 20_000


def benchmark_blocks(
    items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, min_chars: int = 1, block: int = BLOCK_ITEMS
) -> Iterator[tuple[PassageFinder, list[list[int | None]]]]:
    """Finders for all distinct passages of a benchmark, each for a bounded number of them.

    A finder numbers its passages; the list beside it holds the ids of the
    items with each passage.  Items may share an id or have none.
    """
    folded = F.pandas_udf(lambda texts: texts.map(fold), "string")
    rows = (
        items.where("text IS NOT NULL")
        .select("item_id", folded("text").alias("passage"))
        .where(F.length("passage") >= min_chars)
        .groupBy("passage")
        .agg(F.collect_set(F.struct("item_id")).alias("items"))
        .toLocalIterator()
    )
    while chunk := list(islice(rows, block)):
        passages = {number: r["passage"] for number, r in enumerate(chunk)}
        yield PassageFinder(passages, chars_per_edit), [[i["item_id"] for i in r["items"]] for r in chunk]


def benchmark_matches(documents: DataFrame, finder: PassageFinder, ids: list[list[int | None]]) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` of the passages of one block."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, item_id, *place)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                if text
                for number, *place in finder.find(fold(text))
                for item_id in ids[number]
            ]
            found = pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])
            yield found.assign(item_id=pd.array([r[1] for r in rows], dtype="Int64"))

    return documents.select("doc_id", "text").mapInPandas(
        search, "doc_id long, item_id long, start int, end int, edits int"
    )


def contaminated_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark passage in every whole text.

    ``items`` holds ``item_id`` and ``text``.  Texts are compared in lower case
    with single blanks; ``start`` and ``end`` (exclusive) count characters of
    that form.  One edit is allowed for each 20 characters of an item; shorter
    items are found unchanged, as whole words.  NULL and empty texts and items
    match nothing.
    """
    parts = [benchmark_matches(documents, *block) for block in benchmark_blocks(items)]
    if not parts:
        parts = [benchmark_matches(documents.limit(0), PassageFinder({0: "nothing"}, CHARS_PER_EDIT), [[]])]
    return reduce(DataFrame.unionByName, parts)


def _holds_none(finder: PassageFinder):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not t or not finder.find(fold(t)) for t in texts], dtype=bool)

    return clean


def without_contamination(documents: DataFrame, items: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents in which no benchmark passage is found; all columns stay.

    Items under ``min_chars`` characters also stand in texts by chance, so no
    document is dropped for them.
    """
    for finder, _ in benchmark_blocks(items, min_chars=min_chars):
        documents = documents.where(_holds_none(finder)(F.col("text")))
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search every document of a corpus for the passages of its benchmark."""
    return contaminated_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
