"""Batch jobs that persist their results: the staged pipeline and tables maintained across runs."""
