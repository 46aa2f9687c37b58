"""Batch jobs that read sources, update warehouse tables and report the results."""
