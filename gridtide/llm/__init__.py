"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` columns. Annotation operators preserve
all rows and columns; an output column overwrites an input column of the same name. Null text is
treated as empty. Nothing else in gridtide depends on this package.
"""
