"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A *document* is a ``(doc_id, text)`` pair. Ids may be null or non-unique; rows that match on both are *duplicates*.
- Reporting operators return one row per input row, with only their documented columns.
- Operators that filter or transform documents preserve the input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
