"""Warehouse batch jobs, organized by subject area.

A job is a function ``(spark, source, **parameters) -> DataFrame``, where ``source`` is the raw
input directory. Many also take a ``warehouse`` directory. Load jobs write their tables there,
falling back to a scratch directory. Reports only read from it, falling back to deriving their
tables from the raw inputs.

In each subject area, ``model`` declares the tables and shared definitions, and ``sql`` holds DuckDB
reference queries for the jobs at their default parameters, which the tests compare against.
"""
