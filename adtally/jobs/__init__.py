"""Batch jobs that modify stored tables. Each can be rerun after an interruption."""
