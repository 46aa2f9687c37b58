"""Predefined queries over a directory of source extracts.

Each query is a function ``(spark, data_dir) -> DataFrame`` that runs a plan, job or model on the
tables of ``sources.dataset.Dataset``. Writes go to a scratch warehouse, so the source directory
is never modified. Dates default to Q1 2024, the period covered by the extracts.

Queries that can be expressed in plain SQL have a reference statement of the same name in ``sql/``.
"""
