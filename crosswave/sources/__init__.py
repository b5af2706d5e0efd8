"""Readers for tables, CSV files, manifests, sheets and upload areas."""
