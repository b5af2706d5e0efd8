"""Harmonise the yearly editions of a wide questionnaire and compute its indicators on Spark."""

__version__ = "0.1.0"
