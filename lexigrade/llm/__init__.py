"""Corpus preparation for language model training: filtering, deduplication, search, formatting and tokenization.

All operators follow these conventions:

* Null text is treated as an empty string. Null IDs are passed through like any other ID.
* Texts are never truncated, regardless of length.
* Repeated rows are preserved and count as duplicates of each other.
* An empty input produces an empty DataFrame with the usual output columns.
* Most operators append columns to their input, overwriting any column of the same name. Operators that produce new
  rows (groups, archive records, hits and conversations) drop the other input columns.

Nothing else in the library imports this package.
"""
