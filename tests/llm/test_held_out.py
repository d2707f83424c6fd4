"""Models on documents that they were not fitted to."""

import os

import pytest
from wavelore.llm.packing import packed_sequences
from wavelore.llm.quality import quality_scores
from wavelore.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_classifiers_on_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label, least in ((quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.9)):
        rows = scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
        assert (rows["predicted"] == rows[label]).mean() >= least


def test_packed_ids_are_those_of_whole_texts(spark, folder):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packed_sequences(spark, folder).where("doc_id < 50").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 50").collect()}
    assert {p["doc_id"] for p in pieces} == set(texts)
    for p in pieces:
        ids = np.array([*tokenizer.encode(texts[p["doc_id"]], add_special_tokens=False).ids, 2], dtype="<u4")
        assert zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"]
