"""Writers for files, catalog tables, run records and tables with atomic commits."""
