"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this subpackage. ``README.md`` in this directory describes
the operators, and ``queries`` binds each of them to a folder of Parquet tables.
"""
