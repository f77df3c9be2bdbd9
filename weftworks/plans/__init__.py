"""Business logic, with one package per domain.

In each package, ``queries`` defines the results that can be computed from a data directory,
``jobs`` holds the jobs that write multiple outputs, and the other modules contain DataFrame
transformations. ``sql`` defines equivalent DuckDB queries as an independent check.
"""
