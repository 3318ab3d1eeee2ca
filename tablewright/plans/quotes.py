"""Daily stock quote jobs: neighbours, moving averages, trend runs, reshaping, enrichment.

A ticker has at most one row per trading day once exact repeats are collapsed, so a
ticker's history is bounded (about 250 rows a year) and per-ticker windows are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import capitalize_words, prefix_before
from tablewright.operators.joins import lookup_enrich
from tablewright.operators.windows import first_value, partition_total
from tablewright.tables import read_table

PRICE_MEASURES = ["open", "high", "low", "close"]


def daily_rows(quotes: DataFrame) -> DataFrame:
    """Quotes with a ticker, exact repeats collapsed."""
    return quotes.where(F.col("ticker").isNotNull()).distinct()


def trend(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """'Up' when close - open > 0, 'Down' when <= 0 (flat days are Down), NULL if unknown."""
    o = F.col(open_) if isinstance(open_, str) else open_
    c = F.col(close) if isinstance(close, str) else close
    diff = c - o
    return F.when(diff > 0, "Up").when(diff <= 0, "Down")


def quote_daily_change(quotes: DataFrame) -> DataFrame:
    """Previous and next close per ticker and day, and the change from the previous close."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    d = daily_rows(quotes).select("ticker", "trade_date", "close")
    return d.select(
        "ticker", "trade_date", "close",
        F.lag("close").over(w).alias("prev_close"),
        F.lead("close").over(w).alias("next_close"),
    ).withColumn("change", F.col("close") - F.col("prev_close"))


def quote_file_audit(quotes: DataFrame) -> DataFrame:
    """Load report per delivered file: repeated lines, days outside its year and missing closes.

    The year stands between the last '_' and the ending '.csv' of the file name.
    """
    days = quotes.groupBy("file_name", "trade_date").agg(F.count(F.lit(1)).alias("n"), F.max("close").alias("close"))
    year = F.nullif(F.regexp_extract("file_name", r"_([0-9]{4})\.csv\z", 1), F.lit("")).cast("int")
    day = F.col("trade_date").isNotNull()
    report = days.withColumn("file_year", year).groupBy("file_name", "file_year").agg(
        F.sum("n").alias("n_lines"),
        F.count("trade_date").alias("n_days"),
        F.count_if(F.substring("trade_date", 1, 4).try_cast("int") != F.col("file_year")).alias("n_stray"),
        F.count_if(day & F.col("close").isNull()).alias("n_no_close"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
    )
    return report.select(
        "file_name", prefix_before("file_name", "_").alias("file_ticker"), "file_year", "n_lines", "n_days",
        (F.col("n_lines") - F.col("n_days")).alias("n_repeats"),
        F.when(F.col("file_year").isNotNull(), F.col("n_stray")).alias("n_stray"), "n_no_close", "first_date", "last_date",
    )


def quote_moving_average(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Mean of the non-NULL closes in this row and the ticker's ``n - 1`` previous rows."""
    w = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(-(n - 1), 0)
    d = daily_rows(quotes).select("ticker", "trade_date", "close")
    return d.select("ticker", "trade_date", "close", F.avg("close").over(w).alias(f"avg_close_{n}"))


def quote_year_to_date(quotes: DataFrame) -> DataFrame:
    """Each close against the first of its year, and the day's share of the year's volume.

    Days without a close are left out, and so are those without a date.
    """
    days = quotes.where("ticker IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL").groupBy("ticker", "trade_date").agg(
        F.min("close").alias("close"), F.min("volume").alias("volume")
    )
    by = ["ticker", "year"]
    opened = first_value(days.withColumn("year", F.substring("trade_date", 1, 4)), "close", by, ["trade_date"], out="first_close")
    whole = partition_total(opened, F.sum("volume"), by, out="year_volume")
    change = F.try_divide(F.col("close") - F.col("first_close"), F.col("first_close")) * 100
    return whole.select(
        "ticker", "trade_date", "close", "first_close", change.alias("pct_change"), F.try_divide("volume", "year_volume").alias("volume_share")
    )


def consecutive_runs(df: DataFrame, by: list[str], order: str, status: Column, status_name: str = "status") -> DataFrame:
    """Gaps and islands: one row per maximal run of equal status (NULL equals NULL).

    A run starts where the status differs null-safely from the previous row's; a running
    sum of those starts numbers the runs.  Gaps in ``order`` values do not end a run.
    """
    w = Window.partitionBy(*by).orderBy(order)
    s = df.select(*by, order, status.alias(status_name))
    prev = F.lag(status_name).over(w)
    starts = s.withColumn(
        "_start", F.when(F.row_number().over(w) == 1, 1).when(~prev.eqNullSafe(F.col(status_name)), 1).otherwise(0)
    )
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*by, "_run").agg(
        F.first(status_name).alias(status_name),
        F.min(order).alias("start_date"), F.max(order).alias("end_date"), F.count(F.lit(1)).alias("n_days"),
    ).drop("_run")


def quote_trend_runs(quotes: DataFrame) -> DataFrame:
    """Runs of consecutive trading days with the same Up/Down/NULL trend, per ticker."""
    d = daily_rows(quotes)
    runs = consecutive_runs(d, ["ticker"], "trade_date", trend(), status_name="trend")
    return runs.select("ticker", "trend", "start_date", "end_date", "n_days")


def quote_prices_long(quotes: DataFrame) -> DataFrame:
    """One row per quote row and price measure (NULL prices kept); one scan, no union."""
    return quotes.unpivot(["file_name", "ticker", "trade_date"], PRICE_MEASURES, "measure", "price")


def quotes_with_company_name(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Every quote row with its company name (exact ticker match, else NULL)."""
    return lookup_enrich(quotes, "ticker", companies, "ticker", ["company_name"])


def company_name_capitalized(companies: DataFrame) -> DataFrame:
    """Company names with every word's first character upper-cased, the rest untouched."""
    return companies.select("ticker", "company_name", capitalize_words("company_name").alias("capitalized"))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def quote_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_file_audit(read_table(spark, data_dir, "quotes"))


def quote_year_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_year_to_date(read_table(spark, data_dir, "quotes", "ticker", "trade_date", "close", "volume"))


def quote_daily_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_daily_change(_quotes(spark, data_dir))


def quote_moving_average_5d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_moving_average(_quotes(spark, data_dir), 5)


def quote_trend_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_trend_runs(_quotes(spark, data_dir))


def quote_prices_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_prices_long(_quotes(spark, data_dir))


def quotes_with_company_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes_with_company_name(_quotes(spark, data_dir), read_table(spark, data_dir, "companies"))


def company_name_capitalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_name_capitalized(read_table(spark, data_dir, "companies"))


_DAILY = "WITH d AS (SELECT DISTINCT * FROM quotes WHERE ticker IS NOT NULL)\n"

QUOTE_DAILY_CHANGE_SQL = _DAILY + """
SELECT ticker, trade_date, close,
  lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close,
  lead(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_close,
  close - lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS change
FROM d
"""

QUOTE_MOVING_AVERAGE_5D_SQL = _DAILY + """
SELECT ticker, trade_date, close,
  avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_close_5
FROM d
"""

QUOTE_TREND_RUNS_SQL = _DAILY + """
, t AS (SELECT ticker, trade_date,
          CASE WHEN close - open > 0 THEN 'Up' WHEN close - open <= 0 THEN 'Down' END AS trend FROM d),
s AS (SELECT *, CASE WHEN lag(trend) OVER w IS NOT DISTINCT FROM trend AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS st
      FROM t WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
r AS (SELECT *, sum(st) OVER (PARTITION BY ticker ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT ticker, any_value(trend) AS trend, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_days
FROM r GROUP BY ticker, run
"""

QUOTE_PRICES_LONG_SQL = """
SELECT file_name, ticker, trade_date, measure, price FROM (
  SELECT file_name, ticker, trade_date, 'open' AS measure, open AS price, 1 AS o FROM quotes
  UNION ALL SELECT file_name, ticker, trade_date, 'high', high, 2 FROM quotes
  UNION ALL SELECT file_name, ticker, trade_date, 'low', low, 3 FROM quotes
  UNION ALL SELECT file_name, ticker, trade_date, 'close', close, 4 FROM quotes)
"""

QUOTES_WITH_COMPANY_NAME_SQL = """
SELECT q.*, c.company_name FROM quotes q LEFT JOIN companies c ON q.ticker = c.ticker
"""

QUOTE_FILE_AUDIT_SQL = r"""
WITH d AS (SELECT file_name, trade_date, count(*) AS n, max(close) AS close FROM quotes GROUP BY ALL),
y AS (SELECT *, nullif(regexp_extract(file_name, '_([0-9]{4})\.csv$', 1), '')::INT AS file_year FROM d)
SELECT file_name, split_part(file_name, '_', 1) AS file_ticker, file_year, sum(n)::BIGINT AS n_lines,
       count(trade_date) AS n_days, sum(n)::BIGINT - count(trade_date) AS n_repeats,
       CASE WHEN file_year IS NOT NULL THEN count(*) FILTER (trade_date[:4]::INT <> file_year) END AS n_stray,
       count(*) FILTER (trade_date IS NOT NULL AND close IS NULL) AS n_no_close,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM y GROUP BY file_name, file_year
"""

QUOTE_YEAR_TO_DATE_SQL = """
WITH days AS (
  SELECT ticker, trade_date, min(close) AS close, min(volume) AS volume FROM quotes
  WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL GROUP BY ALL),
years AS (
  SELECT ticker, trade_date[:4] AS year, arg_min(close, trade_date) AS first_close, sum(volume) AS year_volume FROM days GROUP BY ALL)
SELECT ticker, trade_date, close, first_close, (close - first_close) / nullif(first_close, 0) * 100 AS pct_change,
       volume / nullif(year_volume, 0) AS volume_share
FROM days JOIN years USING (ticker) WHERE trade_date[:4] = year
"""
