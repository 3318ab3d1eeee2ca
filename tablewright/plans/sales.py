"""Sales message jobs: decode topic records and find frequent countries.

Records are JSON objects ``{"country": ..., "sales_count": ...}`` as UTF-8 bytes, as a
message consumer receives them; redelivered records repeat ``(partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.parsing import json_field, normalized_code, whole_json_object
from tablewright.tables import read_table

def decode_sales_value(value: str | Column = "value") -> Column:
    """``struct<country, sales_count>`` from the binary value.

    Only a complete, strict JSON object counts.  ``country`` is kept exactly as written if it
    is a JSON string, and ``sales_count`` if it is a JSON integer within int range; otherwise
    they are NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    record = whole_json_object(v.cast("string"))
    fields = F.struct(json_field(record, "$.country", "string").alias("country"),
                      json_field(record, "$.sales_count", "int").alias("sales_count"))
    return F.when(record.isNotNull(), fields)


def decode_messages(records: DataFrame) -> DataFrame:
    """Typed rows next to their delivery coordinates."""
    d = decode_sales_value("value")
    return records.select(
        "partition", "offset", "timestamp",
        d.getField("country").alias("country"), d.getField("sales_count").alias("sales_count"),
    )


def unique_records(records: DataFrame) -> DataFrame:
    """One record per (partition, offset): redelivered copies are identical."""
    return records.dropDuplicates(["partition", "offset"])


def sales_messages_decoded(records: DataFrame) -> DataFrame:
    d = decode_messages(unique_records(records.select("partition", "offset", "timestamp", "value")))
    return d.withColumn("valid", F.col("country").isNotNull() & F.col("sales_count").isNotNull())


def valid_sales(records: DataFrame) -> DataFrame:
    """Unique, decodable records with a normalised country and a sales count."""
    d = decode_messages(unique_records(records.select("partition", "offset", "timestamp", "value")))
    return d.where(F.col("country").isNotNull() & F.col("sales_count").isNotNull()).withColumn(
        "country", normalized_code("country")
    )


def country_running_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country").agg(F.count(F.lit(1)).alias("messages"), F.sum("sales_count").alias("total_sales"))


def country_hourly_totals(sales: DataFrame) -> DataFrame:
    """Units per country in one-hour windows aligned to whole hours of the record time."""
    g = sales.groupBy("country", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("sales_count").alias("total_sales")
    )
    return g.select("country", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "total_sales")


def frequent_countries_approx(records: DataFrame, support: float = 0.1) -> DataFrame:
    """Countries with at least ``support`` of the decoded records, from one sketch pass.

    ``freqItems`` keeps a bounded set of counters in a single aggregate; asking it for a
    slightly lower support makes sure every country at or above ``support`` is reported.
    Extra countries may appear.
    """
    d = decode_messages(unique_records(records.select("partition", "offset", "timestamp", "value")))
    countries = d.where(F.col("country").isNotNull()).select(normalized_code("country").alias("country"))
    items = countries.freqItems(["country"], support * 0.9)
    return items.select(F.explode(F.array_distinct("country_freqItems")).alias("country"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_messages")


def sales_messages_decoded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_messages_decoded(_messages(spark, data_dir))


def frequent_countries_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_countries_approx(_messages(spark, data_dir))


SALES_MESSAGES_DECODED_SQL = """
WITH u AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, decode(value) AS t FROM sales_messages),
j AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM u)
SELECT partition, "offset", timestamp,
  CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j ->> '$.country' END AS country,
  CASE WHEN json_type(j, '$.sales_count') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(j ->> '$.sales_count' AS INTEGER) END AS sales_count,
  (CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j ->> '$.country' END) IS NOT NULL
  AND (CASE WHEN json_type(j, '$.sales_count') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(j ->> '$.sales_count' AS INTEGER) END) IS NOT NULL AS valid
FROM j
"""

SALES_COUNTRY_RUNNING_TOTALS_SQL = f"""
WITH d AS ({SALES_MESSAGES_DECODED_SQL})
SELECT upper(trim(country)) AS country, count(*) AS messages, sum(sales_count) AS total_sales
FROM d WHERE valid GROUP BY 1
"""

SALES_COUNTRY_HOURLY_TOTALS_SQL = f"""
WITH d AS ({SALES_MESSAGES_DECODED_SQL})
SELECT upper(trim(country)) AS country, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, sum(sales_count) AS total_sales
FROM d WHERE valid GROUP BY 1, 2, 3
"""

FREQUENT_COUNTRIES_EXACT_SQL = f"""
WITH d AS ({SALES_MESSAGES_DECODED_SQL}),
c AS (SELECT upper(trim(country)) AS country FROM d WHERE country IS NOT NULL)
SELECT country FROM c GROUP BY country HAVING count(*) * 10 >= (SELECT count(*) FROM c)
"""
