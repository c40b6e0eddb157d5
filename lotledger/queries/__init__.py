"""Jobs and reports exposed as functions that take ``(spark, sf_dir)`` and return their result.

``sf_dir`` is a snapshot: a folder of Parquet exports of a warehouse's tables. Queries that write
use their own scratch warehouse, so a job can be dry-run on real data without side effects. The
``*_SQL`` constants are the equivalent DuckDB queries, used by the tests.
"""
