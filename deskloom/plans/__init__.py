"""Batch jobs.

Each subpackage contains modules of DataFrame transformations, a `queries` module that runs them
against a data directory, and a `sql` directory with the equivalent DuckDB queries.
"""
