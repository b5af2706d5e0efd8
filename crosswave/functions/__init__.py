"""Column expressions: text, cell types, question codes, keyword rules and CSV text."""
