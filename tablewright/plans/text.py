"""Word counts over the ``documents`` corpus, written out as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import normalized_tokens, raw_tokens
from tablewright.tables import read_table, run_folder


def word_count(texts: DataFrame, col: str = "text") -> DataFrame:
    """Raw tokens: split at every single space and line break; empty tokens count too."""
    words = texts.where(F.col(col).isNotNull()).select(F.explode(raw_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_normalized(texts: DataFrame, col: str = "text") -> DataFrame:
    """Lower-cased tokens split on runs of non-word characters; empty tokens dropped."""
    words = texts.where(F.col(col).isNotNull()).select(F.explode(normalized_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_word_lines(counts: DataFrame, path: str) -> None:
    """One 'word count' line per row; lines end with '\\n' only, so tokens may hold '\\r'."""
    line = F.concat_ws(" ", F.col("word"), F.col("count").cast("string"))
    counts.select(line.alias("value")).write.option("lineSep", "\n").text(path)


def read_word_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse 'word count' lines back: the count follows the last space."""
    lines = spark.read.option("lineSep", "\n").text(path)
    cut = F.length("value") - F.length(F.substring_index("value", " ", -1))
    return lines.select(
        F.substring("value", F.lit(1), cut - 1).alias("word"),
        F.substring_index("value", " ", -1).cast("long").alias("count"),
    )


def word_count_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts raw tokens, writes them as text lines and returns the lines read back."""
    out = run_folder(spark, "word-count")
    write_word_lines(word_count(read_table(spark, data_dir, "documents", "text")), out)
    return read_word_lines(spark, out)


def word_count_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_normalized(read_table(spark, data_dir, "documents", "text"))


WORD_COUNT_RAW_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}_]+')) AS word FROM documents
      WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
