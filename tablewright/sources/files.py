"""File readers and writers: CSV, JSON Lines, text, whole files, Parquet, capped outputs.

Readers take a declared schema wherever one is known; inference costs an extra pass over
the data and is opt-in.  Writers never collect rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.tables import folder_bytes, folder_files, local_path, remove_folder, run_folder


def csv_scan(spark: SparkSession, path: str, schema: str | T.StructType | None = None, header: bool = True,
             sep: str = ",", infer: bool = False) -> DataFrame:
    """Delimited read.  Without a schema every column is text (``_c0``.. without a header)."""
    r = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        r = r.schema(schema)
    elif infer:
        r = r.option("inferSchema", True)
    return r.csv(path)


def csv_read_mode(spark: SparkSession, path: str, schema: str | T.StructType, mode: str,
                  date_format: str | None = None, corrupt: str = "_corrupt_record", header: bool = True) -> DataFrame:
    """CSV read in ``PERMISSIVE``, ``DROPMALFORMED`` or ``FAILFAST`` mode.

    In permissive mode the schema gains ``corrupt`` holding the raw text of bad lines.
    Spark only checks the columns a query reads, so select whole rows before filtering
    on ``corrupt``.
    """
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if mode == "PERMISSIVE" and corrupt not in st.fieldNames():
        st = T.StructType(st.fields + [T.StructField(corrupt, T.StringType(), True)])
    r = spark.read.schema(st).option("header", header).option("mode", mode)
    if mode == "PERMISSIVE":
        r = r.option("columnNameOfCorruptRecord", corrupt)
    if date_format:
        r = r.option("dateFormat", date_format)
    return r.csv(path)


def json_scan(spark: SparkSession, path: str, schema: str | T.StructType | None = None, **options: str) -> DataFrame:
    """JSON Lines read (one object per line)."""
    r = spark.read.options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line."""
    return spark.read.text(path)


def whole_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One ``(path, content)`` row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value``: text lines with their file and 1-based line number.

    Whole files are read so that line numbers are exact; meant for many small files.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value")
    lines = files.select("file_name", F.posexplode(F.split("value", "\r?\n", -1)).alias("pos", "value"))
    last_empty = F.col("value") == ""
    sized = lines.withColumn("_n", F.max("pos").over(Window.partitionBy("file_name")))
    return sized.where(~(last_empty & (F.col("pos") == F.col("_n")))).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


def drop_header_lines(lines: DataFrame, header: str | None = None, col: str = "value") -> DataFrame:
    """Remove lines equal to the header (every file repeats it); equality, not ``contains``."""
    if header is None:
        header = lines.select(col).first()[0]
    return lines.where(F.col(col) != header)


def parse_delimited(lines: DataFrame, sep: str, fields: list[tuple[int, str, str]], col: str = "value") -> DataFrame:
    """Split lines on a regex separator and cast chosen positions: ``(index, name, type)``."""
    parts = F.split(F.col(col), sep, -1)
    return lines.select(*[F.get(parts, i).try_cast(t).alias(name) for i, name, t in fields])


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the source path, file name and stem (name without its last extension)."""
    name = F.col("_metadata.file_name")
    return df.select(
        "*", F.col("_metadata.file_path").alias("source_path"), name.alias("source_file"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("source_stem"),
    )


def parquet_write(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Create, append to or overwrite a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def csv_sink(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """CSV write that keeps text exactly (no whitespace trimming)."""
    (df.write.mode(mode).option("header", header).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


#: JSON options that keep microseconds and stop at a line that does not fit, instead of losing either.
EXACT_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST",
}


# CSV options under which every text survives: quotes are doubled, backslashes are plain, and
# quoted line breaks and outer spaces stay.
EXACT_CSV = {
    "header": "true", "escape": '"', "nullValue": r"\N", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def exact_csv_sink(df: DataFrame, path: str) -> None:
    r"""CSV files with a header line that :func:`exact_csv_scan` reads back unchanged.

    NULL is written as ``\N``; a text that starts with a backslash gets one more in front.
    """
    texts = {f.name: F.regexp_replace(f.name, r"^(?=\\)", r"\\") for f in df.schema if f.dataType == T.StringType()}
    df.withColumns(texts).write.options(**EXACT_CSV, quoteAll=True).csv(path)


def exact_csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`exact_csv_sink`; ``schema`` is that of the written rows."""
    df = spark.read.options(**EXACT_CSV, multiLine=True, mode="FAILFAST").schema(schema).csv(path)
    return df.withColumns({f.name: F.regexp_replace(f.name, r"^\\", "") for f in schema if f.dataType == T.StringType()})


def text_sink(df: DataFrame, path: str, cols: list[str | Column], sep: str = " ") -> None:
    """One line per row: the columns joined by ``sep``; lines end with '\\n'."""
    line = F.concat_ws(sep, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
    df.select(line.alias("value")).write.option("lineSep", "\n").text(path)


def write_max_records(df: DataFrame, path: str, n: int, fmt: str = "parquet", **options: str) -> None:
    """Write with at most ``n`` rows in any output file."""
    df.write.options(**options).option("maxRecordsPerFile", n).format(fmt).save(path)


def write_target_size(df: DataFrame, path: str, max_bytes: int, fmt: str = "parquet", **options: str) -> int:
    """Aim at files of about ``max_bytes`` by the mean encoded width of all rows.

    The rows are written once to a scratch folder to measure them and again with a cap on
    rows per file (best effort: compression varies).  Returns the cap.
    """
    spark = df.sparkSession
    whole = run_folder(spark, "width")
    df.write.options(**options).format(fmt).save(whole)
    rows = spark.read.options(**options).schema(df.schema).format(fmt).load(whole)
    width = folder_bytes(spark, whole) / max(rows.count(), 1)
    cap = max(1, int(max_bytes / max(width, 1)))
    write_max_records(rows, path, cap, fmt, **options)
    remove_folder(spark, whole)
    return cap


def sized_text_files(lines: DataFrame, path: str, max_bytes: int, tasks: int | None = None) -> None:
    """Write the one text column as lines into files of at most ``max_bytes`` bytes.

    Lines over half of that get a file of their own; the others are put together while less than half
    is written, so a file is larger only if a single line is.  ``tasks`` of them cut and write the files;
    give as many as made the lines, or else Spark's shuffle partitions share them, and grow with the text.
    """
    value = lines.columns[0]
    sized = lines.select(value, (F.octet_length(value) + 1).alias("_size"), F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    if tasks:
        sized = sized.repartitionById(tasks, F.col("_part"))
    large = F.col("_size") * 2 > max_bytes
    before = Window.partitionBy("_part", large).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    block = F.when(large, F.col("_row")).otherwise(F.floor(F.coalesce(F.sum("_size").over(before), F.lit(0)) * 2 / max_bytes))
    named = sized.select(value, F.concat_ws("-", "_part", large.cast("int"), block.cast("long")).alias("file"))
    named.write.partitionBy("file").option("lineSep", "\n").text(path)


def bucketed_table(df: DataFrame, key: str, label: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as a new table bucketed and sorted by ``key``, and return the stored table.

    Joins and groupings by the key of tables with equally many buckets need no shuffle.  Each bucket is one
    file; ``buckets`` defaults to the session's shuffle partitions, so set it by the size of the largest table.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_folder(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)


def from_records(spark: SparkSession, data: list, schema: str | T.StructType | None = None) -> DataFrame:
    """A small driver-side list as a DataFrame (fixtures and lookups only)."""
    return spark.createDataFrame(data, schema)


def output_files(path: str) -> list[str]:
    """Data files of a written folder (local file systems)."""
    return folder_files(local_path(path))
