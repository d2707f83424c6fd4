"""Prepares a document corpus for language-model training, stage by stage.

Each stage reads what the one before it kept.  The first three drop documents,
the fourth rewrites texts, and the last packs what is left into sequences.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelore.llm.decontamination import without_contamination
from wavelore.llm.packing import pack_documents
from wavelore.llm.privacy import sanitised
from wavelore.llm.quality import fit_quality, with_quality
from wavelore.llm.simhash import without_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    NULL and empty texts are judged as empty, repeated rows alike; all columns
    stay as they are.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    return with_quality(docs, model, score).where(F.col(score) >= 0.3).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and terms that reveal it."""
    return sanitised(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of related texts, with their token ids."""
    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return pack_documents(docs, path.read_text(encoding="utf-8"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("personal data removal", hide_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus; each result is written to the shared folder and read again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
