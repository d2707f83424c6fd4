"""Training sequences of related documents by lexical retrieval.

Documents are dealt over shards.  Each shard ranks its documents for one
another by BM25 over their tokens: a window starts with a seed document and is
filled with its best neighbours that are still unused.  The neighbour that
doesn't fit is cut, and its rest becomes the next seed, so that only the last
window of a shard needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.tokens import WordEncoder

WINDOW = 4096

#: Bytes of text for which one shard is made; its index is held by one task.
SHARD_BYTES = 16 << 20

#: A seed's terms that are looked up at once, rarest first, and the neighbours taken from one lookup.
QUERY_TERMS = 24
NEIGHBOURS = 24


class TermIndex:
    """BM25 postings of a shard's documents; terms are token ids."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        found = [np.unique(ids, return_counts=True) for ids in documents]
        self.terms = [terms for terms, _ in found]
        owner = np.repeat(np.arange(len(found)), [len(terms) for terms in self.terms])
        term, count = np.concatenate(self.terms), np.concatenate([counts for _, counts in found])
        order = np.argsort(term, kind="stable")
        self.owner = owner[order]
        self.starts = np.searchsorted(term[order], np.arange(int(term.max()) + 2))
        self.holders = np.diff(self.starts)
        sizes = np.fromiter(map(len, documents), dtype=float)
        rarity = np.log1p((len(documents) - self.holders + 0.5) / (self.holders + 0.5))
        damping = k1 * (1 - b + b * sizes / sizes.mean())
        count = count[order]
        self.weight = rarity[term[order]] * count * (k1 + 1) / (count + damping[self.owner])

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share the seed's rarest terms, best first.

        Where all that share these are used, the next terms are looked up.
        """
        terms = self.terms[seed]
        terms = terms[self.holders[terms] > 1]
        terms = terms[np.argsort(self.holders[terms], kind="stable")]
        for first in range(0, len(terms), QUERY_TERMS):
            spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[first : first + QUERY_TERMS]]
            owners = np.concatenate([self.owner[s] for s in spans])
            if not unused[owners].any():
                continue
            scores = np.bincount(owners, np.concatenate([self.weight[s] for s in spans]), len(unused)) * unused
            best = np.argpartition(-scores, min(NEIGHBOURS, len(scores) - 1))[:NEIGHBOURS]
            return best[np.argsort(-scores[best], kind="stable")][: np.count_nonzero(scores[best])]
        return np.zeros(0, dtype=int)


def fill_windows(documents: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, window number, offset)`` that hold every token once."""
    index = TermIndex(documents)
    unused = np.ones(len(documents), dtype=bool)
    following, number, offset = 0, 0, 0
    waiting: list[int] = []
    while True:
        waiting = [d for d in waiting if unused[d]]
        if waiting:
            document = waiting.pop(0)
        else:
            while following < len(documents) and not unused[following]:
                following += 1
            if following == len(documents):
                return
            document = following
        unused[document] = False
        start, size = 0, len(documents[document])
        while start < size:
            length = min(size - start, window - offset)
            yield document, start, length, number, offset
            start, offset = start + length, offset + length
            if offset == window:
                number, offset, waiting = number + 1, 0, []
        if offset and not waiting:
            waiting = index.neighbours(document, unused).tolist()


def pack_documents(
    documents: DataFrame, tokenizer: str, end: int = 2, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Pack whole documents into sequences of ``window`` tokens.

    ``tokenizer`` is the content of a tokenizer's JSON file; ``end`` follows
    each document's ids.  Returns one row per piece: ``doc_id``, ``start``
    (its document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.  Rows are
    packed one by one, repeated ids included; NULL and empty texts are the end
    id alone.
    """
    encoder = WordEncoder(tokenizer)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // shard_bytes + 1

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            small = [encoder.encode(t, end) for t in batch["text"]]
            ids = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else b"\0" + x.tobytes() for x in small]
            yield pd.DataFrame({"shard": batch["shard"], "doc_id": batch["doc_id"], "ids": ids})

    def pack(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        # An odd number of bytes marks ids that need 32 bits.
        texts = [
            np.frombuffer(x, dtype="<u4", offset=1) if len(x) % 2 else np.frombuffer(x, dtype="<u2") for x in rows["ids"]
        ]
        pieces = list(fill_windows(texts, window))
        owner = [p[0] for p in pieces]
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].to_numpy()[owner],
                "start": [p[1] for p in pieces],
                "length": [p[2] for p in pieces],
                "ids": [texts[d][a : a + n].astype("<u4").tobytes() for d, a, n, _, _ in pieces],
                "doc_tokens": [len(texts[d]) for d in owner],
                "sequence_id": [(key[0] << 32) + p[3] for p in pieces],
                "offset": [p[4] for p in pieces],
            }
        )

    return (
        documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "doc_id", "text")
        .mapInPandas(encode, "shard long, doc_id long, ids binary")
        .groupBy("shard")
        .applyInPandas(
            pack,
            "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document of a corpus; the ids of each piece are given by their CRC32."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(documents, path.read_text(encoding="utf-8")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
