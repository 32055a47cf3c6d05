"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each input row produces one output row, including duplicate rows and rows with a null ID. Empty
  input produces an empty result with the usual schema.
- Other columns are never read, so their names cannot cause conflicts. When they are passed
  through, an output column replaces any input column with the same name.
"""
