"""Predefined queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries never write to their input folder. Those that persist data use a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use
as a reference.
"""
