"""End-to-end jobs and named queries.

A job (``run_*``) takes input and output paths, writes its results and returns the primary one. A
named query takes ``(spark, data_dir)``, where ``data_dir`` is the directory described in
``gleanery.sources.tables``. A query that wraps a job writes the job's output to scratch space.

The ``*_sql`` modules provide equivalent DuckDB SQL to validate the results independently.
"""
