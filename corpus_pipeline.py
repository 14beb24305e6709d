"""Training corpus from raw documents: drop junk, near copies and benchmark leaks, then encode.

Each stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.decontamination import drop_contaminated
from tickframe.llm.near_duplicates import drop_near_duplicates
from tickframe.llm.quality import classify_quality
from tickframe.llm.rows import written
from tickframe.llm.word_tokens import encode_texts


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text in their language."""
    judged = classify_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("accepted").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the token ids of their whole texts."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_unleaked),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each stage's result is a table of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
