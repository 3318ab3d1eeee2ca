"""Vehicle-make listing jobs over recorded page fetches (``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.rest import first_appearance, flatten_results, recorded_fetch, rest_ingest
from tablewright.tables import read_table, run_folder


def api_results_flattened_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_results(read_table(spark, data_dir, "api_responses"))


def rest_makes_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages through the recorded listing in batches of 20, appending results to Parquet,
    then returns each make once from the folder read back."""
    out = run_folder(spark, "rest-makes")
    rest_ingest(spark, recorded_fetch(read_table(spark, data_dir, "api_responses")), out, batch_size=20)
    return first_appearance(spark.read.parquet(f"{out}/results"))


API_RESULTS_FLATTENED_SQL = """
WITH ok AS (SELECT request_id, page, body::JSON -> '$.results' AS results FROM api_responses WHERE status = 200)
SELECT request_id, page, (g.i - 1)::INT AS position,
       (results -> (g.i - 1) ->> '$.Make_ID')::INT AS make_id, results -> (g.i - 1) ->> '$.Make_Name' AS make_name
FROM ok, LATERAL generate_series(1, json_array_length(results)::BIGINT) AS g(i)
"""

REST_MAKES_INGEST_SQL = """
WITH ok AS (
  SELECT page, arg_min(body, request_id) AS body FROM api_responses WHERE status = 200 GROUP BY page),
pages AS (SELECT page, json_array_length(body::JSON -> '$.results') AS n, body FROM ok),
firstgap AS (
  SELECT min(g.page) AS gap FROM generate_series(1, (SELECT max(page) + 1 FROM api_responses)) AS g(page)
  WHERE g.page NOT IN (SELECT page FROM pages)),
firstshort AS (SELECT min(page) AS short FROM pages WHERE n < 100),
lim AS (SELECT least(coalesce((SELECT short FROM firstshort), 1 << 30), (SELECT gap FROM firstgap) - 1) AS last_page),
used AS (SELECT * FROM pages WHERE page <= (SELECT last_page FROM lim)),
e AS (
  SELECT page, g.i - 1 AS position, (body::JSON -> '$.results' -> (g.i - 1) ->> '$.Make_ID')::INT AS make_id,
         body::JSON -> '$.results' -> (g.i - 1) ->> '$.Make_Name' AS make_name
  FROM used, LATERAL generate_series(1, n::BIGINT) AS g(i))
SELECT make_id, arg_min(make_name, (page, position)) AS make_name, min(page) AS page FROM e GROUP BY make_id
"""
