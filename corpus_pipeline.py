"""Turns raw documents into token ids for training, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm.personal_data import remove_personal_data
from matchlens.llm.pieces import encode_pieces, model_path
from matchlens.llm.similar_documents import keep_one_of_each
from matchlens.llm.source_mix import repeat_documents
from matchlens.llm.toxicity import drop_toxic
from matchlens.session import new_run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents, as learned from the labels beside them."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    return keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind."""
    return remove_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that each source has its target share of the words."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    return encode_pieces(docs, model_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents, each reading what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
