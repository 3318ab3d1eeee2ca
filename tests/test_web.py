import pytest
from tablewright.sources.files import exact_csv_scan, exact_csv_sink
from tablewright.tables import run_folder


def test_csv_keeps_odd_texts(spark):
    # Texts that CSV readers often change, made up for this test.
    texts = [None, "", " ", " a ", 'say "hi"', '"', "a,b", "x\ny", "x\r\ny", "\r", "\\", "\\N", "\\\\N", 'a\\"b', "é", "#c", "\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    out = run_folder(spark, "odd-csv")
    exact_csv_sink(df, out)
    assert dict(exact_csv_scan(spark, out, df.schema).collect()) == dict(enumerate(texts))
