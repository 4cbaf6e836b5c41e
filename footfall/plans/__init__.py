"""Named queries over a directory of tables, each a function taking ``(spark, data_dir)``.

Queries that run a job write to a new output directory under ``spark.checkpoint.dir``. If a query
can be expressed in plain SQL, the adjacent ``<NAME>_SQL`` constant holds the equivalent DuckDB
statement, which the tests use as a reference to validate the query's result.
"""
