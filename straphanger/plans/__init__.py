"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)``.

Queries that write data also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a matching ``*_SQL`` constant
with the DuckDB equivalent, and the tests verify that both return the same rows.
"""
