"""Structured Streaming jobs that keep warehouse tables up to date.

Transactions count toward their event date however late they arrive, so no job sets a watermark.
Spark's state store holds only state that grows with elapsed time. State that grows with data volume
is kept in date-partitioned tables, and each micro-batch reads only the dates it touches. Writes are
idempotent: a batch replayed after a restart either rewrites the same absolute values or finds that
its rows already exist.
"""
