"""Named queries over a data directory: each is a function ``(spark, data_dir) -> DataFrame``.

Queries never modify the data directory. A query that runs a job writes under the shared directory
and returns the job's output. Where a result can be expressed in SQL, a ``..._SQL`` constant follows
the query. It uses the DuckDB dialect and serves as a reference implementation in tests.
"""
