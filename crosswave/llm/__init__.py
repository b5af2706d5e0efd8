"""Operators that turn raw pages and documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``; embeddings have
``vec_id`` and ``embedding``. IDs are integers. Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string. Text is never truncated.
- When results reference rows by ID, rows with a null ID are dropped and duplicate IDs are resolved by keeping the
  row with the minimum content value. Operators that only add columns to each row accept any ID.
- Ties are broken by the smallest ID, so results don't depend on input order or partitioning.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of name. Operators that return the input columns pass them through.
"""
