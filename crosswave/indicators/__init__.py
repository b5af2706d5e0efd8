"""Analyst-facing indicator tables, each computed from a DataFrame of responses or respondents."""
