"""Prepare language model training data from a corpus of documents.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- Rows with the same ``doc_id`` and text count as one document. A null id is a valid id and sorts last.
- Columns that an operator does not reference never affect it, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
