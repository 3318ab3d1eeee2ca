"""Paged REST ingestion: fetch pages in batches, append results to Parquet, stop at the end.

A *fetch* is a function from a DataFrame of requests ``(page int)`` to a DataFrame of
responses ``(page, status, body)``.  :func:`http_fetch` calls a live endpoint from the
executors (one request per row, inside ``mapInPandas``); :func:`recorded_fetch` replays a
table of earlier responses.  Task retries can repeat a request, so a live endpoint must
be safe to call twice (a GET).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.tables import stored

Fetch = Callable[[DataFrame], DataFrame]

PAGE_SCHEMA = "maxRecords int, results array<struct<Make_ID:int, Make_Name:string>>"
RESPONSE_SCHEMA = "page int, status int, body string"


def http_fetch(url: str, timeout: float = 30.0) -> Fetch:
    """Fetch ``{url}/{page}`` for each request row from the executors.

    A non-200 status or a transport error becomes a row with that status (0 for errors)
    and a NULL body, so one bad page never fails the batch.
    """

    def fetch(requests: DataFrame) -> DataFrame:
        def call(batches):
            import urllib.error
            import urllib.request

            import pandas as pd

            for pdf in batches:
                out = []
                for page in pdf["page"]:
                    try:
                        with urllib.request.urlopen(f"{url.rstrip('/')}/{int(page)}", timeout=timeout) as r:
                            body = r.read().decode("utf-8")
                            out.append((int(page), int(r.status), body if r.status == 200 else None))
                    except urllib.error.HTTPError as e:
                        out.append((int(page), int(e.code), None))
                    except OSError:
                        out.append((int(page), 0, None))
                yield pd.DataFrame(out, columns=["page", "status", "body"])

        return requests.select("page").mapInPandas(call, RESPONSE_SCHEMA)

    return fetch


def recorded_fetch(responses: DataFrame) -> Fetch:
    """Replay recorded responses ``(page, status, body, request_id)``.

    A page answers 200 with the body of its earliest status-200 row when it has one;
    otherwise with the status of its latest failure; pages never recorded answer 404.
    """
    ok = responses.where(F.col("status") == 200).groupBy("page").agg(
        F.min_by("body", "request_id").alias("ok_body")
    )
    failed = responses.where(F.col("status") != 200).groupBy("page").agg(
        F.max_by("status", "request_id").alias("fail_status")
    )
    # Stored once in page order, so each batch reads only the files that hold its own pages.
    answers = ok.join(failed, "page", "full").repartitionByRange("page").sortWithinPartitions("page")
    table = stored(answers, "responses")

    def fetch(requests: DataFrame) -> DataFrame:
        first, last = requests.agg(F.min("page"), F.max("page")).first()
        j = requests.select("page").join(table.where(F.col("page").between(first, last)), "page", "left")
        status = F.when(F.col("ok_body").isNotNull(), F.lit(200)).otherwise(F.coalesce("fail_status", F.lit(404)))
        return j.select("page", status.cast("int").alias("status"), F.col("ok_body").alias("body"))

    return fetch


def parse_pages(responses: DataFrame, schema: str = PAGE_SCHEMA) -> DataFrame:
    """Parsed results of status-200 pages: ``page, n_results, results``; other bodies are never parsed."""
    parsed = F.from_json(F.col("body"), schema)
    ok = responses.where(F.col("status") == 200).select("page", parsed.getField("results").alias("results"))
    return ok.select("page", F.coalesce(F.size("results"), F.lit(0)).alias("n_results"), "results")


def rest_ingest(
    spark: SparkSession,
    fetch: Fetch,
    out_path: str,
    batch_size: int = 20,
    page_size: int = 100,
    first_page: int = 1,
) -> int:
    """Request pages in batches of ``batch_size`` and append each batch's results to Parquet.

    Paging stops before the first page without a 200 answer and after the first page
    holding fewer than ``page_size`` results.  Each batch costs three small Spark jobs
    (fetch and store the answers, read their page counts, append the results); only the
    per-page result counts (``batch_size`` rows) reach the driver.  Returns the number of
    pages used.
    """
    page = first_page
    used = 0
    while True:
        requests = spark.range(page, page + batch_size).select(F.col("id").cast("int").alias("page"))
        # Written once per batch, so the stop decision and the appended rows see the same answers.
        batch_path = f"{out_path}/_batches/{page}"
        fetch(requests).write.parquet(batch_path)
        responses = spark.read.parquet(batch_path)
        pages = parse_pages(responses)
        meta = {r["page"]: r["n_results"] for r in pages.select("page", "n_results").collect()}
        last = None
        stop = False
        for p in range(page, page + batch_size):
            if p not in meta:
                stop = True
                break
            last = p
            if meta[p] < page_size:
                stop = True
                break
        if last is not None:
            rows = pages.where(F.col("page") <= last).select(
                "page", F.posexplode("results").alias("position", "r")
            ).select("page", F.col("position").cast("int"), F.col("r.Make_ID").alias("make_id"),
                     F.col("r.Make_Name").alias("make_name"))
            rows.write.mode("append").parquet(f"{out_path}/results")
            used += last - page + 1
        if stop:
            break
        page += batch_size
    return used


def first_appearance(results: DataFrame) -> DataFrame:
    """One row per make: its name and page from the lowest (page, position)."""
    best = F.min_by(F.struct("make_name", "page"), F.struct("page", "position"))
    return results.where(F.col("make_id").isNotNull()).groupBy("make_id").agg(best.alias("b")).select(
        "make_id", F.col("b.make_name").alias("make_name"), F.col("b.page").alias("page")
    )


def flatten_results(responses: DataFrame, schema: str = PAGE_SCHEMA) -> DataFrame:
    """Every result entry of every status-200 fetch: ``request_id, page, position, make_id, make_name``."""
    parsed = F.from_json(F.col("body"), schema).getField("results")
    ok = responses.where(F.col("status") == 200).select("request_id", "page", parsed.alias("results"))
    return ok.select("request_id", "page", F.posexplode("results").alias("position", "r")).select(
        "request_id", "page", F.col("position").cast("int"), F.col("r.Make_ID").alias("make_id"),
        F.col("r.Make_Name").alias("make_name"),
    )
