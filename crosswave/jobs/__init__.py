"""Batch jobs that take paths or tables, validate their input and write their output."""
