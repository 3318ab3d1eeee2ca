"""Prepare a training corpus: judge quality, drop near copies, cut out benchmarks, mask personal data, pack.

Each stage takes what the one before kept, stored as Parquet, and the last returns the packed pieces
with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, packing, pii, quality, simhash
from tablewright.llm.inputs import tokenizer_file
from tablewright.tables import read_table, stored


def _recounted(docs: DataFrame) -> DataFrame:
    """Let n_chars follow the text again."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _recounted(decontaminate.remove_items(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text")))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return _recounted(pii.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their ids.

    Executors still hold memory of the stages before, so this one is to remember fewer words.
    """
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True, tokens_at_once=1 << 18, remembered_words=100_000)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_copies),
    ("benchmark", cut_benchmarks),
    ("personal_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
