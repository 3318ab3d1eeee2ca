"""tablewright: reusable DataFrame operators and analytic jobs on Apache Spark.

Every operator takes DataFrames and column names and returns a lazy DataFrame,
so Catalyst sees one plan per job.  Jobs in ``tablewright.plans`` read named
Parquet tables from a folder and wire the operators together.
"""

__version__ = "0.1.0"
