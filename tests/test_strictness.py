"""Text that almost fits a rule, readers that stop early, and files in another layout.

All lines and messages here are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from tablewright.plans import ratings, sales


def test_sample_is_the_same_in_another_file_layout(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/ratings.parquet")
    source.orderBy(F.rand(3)).repartition(5).write.parquet(f"{tmp_path}/again")
    first, second = (sorted(map(tuple, ratings.ratings_sample(df, 0.2).collect()), key=str) for df in (source, spark.read.parquet(f"{tmp_path}/again")))
    assert first == second and len(first) > 100


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"country": "UK", "sales_count": 3}', ("UK", 3)),
        (' {"country": " uk", "sales_count": 3, "x": [1]}\r\n', (" uk", 3)),
        ('{"country": 5, "sales_count": 3}', (None, 3)),
        ('{"country": {"a": "b"}, "sales_count": "3"}', (None, None)),
        ("{'country': 'UK', 'sales_count': 3}", None),
        ('{"country": "UK"} {}', None),
        ('{"country": "UK"}, {}', None),
        ('{"country": "UK"', None),
        ('["UK"]', None),
        (None, None),
    ],
)
def test_only_strict_json_objects_are_decoded(spark, text, expected):
    got = spark.createDataFrame([(text,)], "value string").select(sales.decode_sales_value("value").alias("v")).first().v
    assert (got and tuple(got)) == expected


def test_scratch_folder_without_any_setting():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from tablewright.tables import stored\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert stored(s.range(5), 'x').count() == 5 and stored(s.range(3), 'x').count() == 3\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
