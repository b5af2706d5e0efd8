"""Reusable DataFrame transformations for the indicators and jobs."""
