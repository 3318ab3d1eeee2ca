"""Stream transforms for quotes, sales records and text; each also accepts a batch DataFrame.

No watermark is set, so late files and records always count; state then grows with the
number of groups, which is why aggregations here group on bounded keys (ticker-year,
country-hour, word).  Pass ``watermark`` to the window jobs to bound their state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import prefix_before
from tablewright.plans import sales as sales_plans
from tablewright.plans import text as text_plans
from tablewright.plans.quotes import trend


def file_ticker(file_name: str | Column = "file_name") -> Column:
    """The ticker in a ``TICKER_YEAR.csv`` file name: text up to the first '_', case kept."""
    return prefix_before(file_name, "_")


def midnight_utc(day_text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as the instant of midnight UTC, whatever the session zone."""
    d = F.to_date(day_text if isinstance(day_text, Column) else F.col(day_text), "yyyy-MM-dd")
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def as_utc_wall_clock(instant: str | Column) -> Column:
    """An instant as a zone-less timestamp showing its UTC wall-clock time."""
    c = instant if isinstance(instant, Column) else F.col(instant)
    return F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))


def yearly_high_by_company(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Max high per ticker column and year, inner-joined with the static company names."""
    highs = quotes.groupBy("ticker", F.year(F.to_date("trade_date", "yyyy-MM-dd")).alias("year")).agg(
        F.max("high").alias("max_high")
    )
    return highs.join(companies.select("ticker", "company_name"), "ticker").select(
        "ticker", "company_name", "year", "max_high"
    )


def high_windows(quotes: DataFrame, size: str = "10 days", slide: str | None = None,
                 watermark: str | None = None) -> DataFrame:
    """Max high per file ticker in epoch-aligned windows of the trade day (midnight UTC)."""
    q = quotes.select(file_ticker().alias("ticker"), midnight_utc("trade_date").alias("ts"), "high")
    if watermark:
        q = q.withWatermark("ts", watermark)
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    g = q.groupBy("ticker", w.alias("w")).agg(F.max("high").alias("max_high"))
    return g.select("ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_high")


def delivered_high_windows(lines: DataFrame, size: str = "10 days", delay: str = "60 days") -> DataFrame:
    """Max high per ticker column and window; a window closes ``delay`` after the latest day seen.

    What arrives for a closed window is dropped, so state stays bounded.
    """
    q = lines.select("ticker", midnight_utc("trade_date").alias("ts"), "high").withWatermark("ts", delay)
    g = q.groupBy("ticker", F.window("ts", size).alias("w")).agg(F.max("high").alias("max_high"))
    return g.select("ticker", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_high")


TREND_SQL = """
SELECT ticker, trade_date, open, high, low, close, volume,
       CASE WHEN close - open > 0 THEN 'Up' WHEN close - open <= 0 THEN 'Down' END AS trend
FROM {view}
"""


def trend_rows_sql(spark: SparkSession, quotes: DataFrame) -> DataFrame:
    """Quote rows labelled Up/Down, written as SQL over a (streaming) temp view."""
    view = f"quotes_{uuid.uuid4().hex}"
    quotes.select(file_ticker().alias("ticker"), "trade_date", "open", "high", "low", "close", "volume") \
        .createOrReplaceTempView(view)
    return spark.sql(TREND_SQL.format(view=view))


def trend_rows(quotes: DataFrame) -> DataFrame:
    """The same labelling with column expressions."""
    return quotes.select(file_ticker().alias("ticker"), "trade_date", "open", "high", "low", "close", "volume",
                         trend().alias("trend"))


def yearly_high_with_arrival(quotes: DataFrame) -> DataFrame:
    """Max high and latest file arrival per file ticker and year."""
    return quotes.groupBy(
        file_ticker().alias("ticker"), F.year(F.to_date("trade_date", "yyyy-MM-dd")).alias("year")
    ).agg(F.max("high").alias("max_high"), F.max("landed_at").alias("last_landed_at"))


def decoded_records(records: DataFrame) -> DataFrame:
    """``country, sales_count, timestamp`` for every record, undecodable ones included."""
    d = sales_plans.decode_sales_value("value")
    return records.select(d.getField("country").alias("country"), d.getField("sales_count").alias("sales_count"),
                          "timestamp")


def country_running_totals(records: DataFrame) -> DataFrame:
    """Messages and units per country over unique, valid records."""
    return sales_plans.country_running_totals(sales_plans.valid_sales(records))


def country_hourly_totals(records: DataFrame) -> DataFrame:
    """Messages and units per country and one-hour window of the record time."""
    return sales_plans.country_hourly_totals(sales_plans.valid_sales(records))


def word_counts(texts: DataFrame) -> DataFrame:
    """Running count of raw space-separated tokens."""
    return text_plans.word_count(texts)
