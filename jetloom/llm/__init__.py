"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns
all its rows, including duplicates, with result columns added. An input column with the same name as
a result column is overwritten; all others pass through regardless of name. An empty input produces
an empty result with the same columns.
"""
