"""The tables and the tokenizer file that the corpus jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents``: doc_id and whole text of every row."""
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names, on every machine alike."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
