"""Operators that turn crawled documents into training data for language models.

Nothing else in the library depends on this package. There are two kinds of operator:

* Row-wise operators evaluate each text independently and add one column, replacing any existing column
  with that name. They do not shuffle and they ignore IDs, so duplicate rows are evaluated separately.
* Cross-row operators read only their documented columns and return a DataFrame with its own schema.

Null text is always treated as empty. Text offsets are zero-based code point indices, and end offsets are exclusive.
"""
