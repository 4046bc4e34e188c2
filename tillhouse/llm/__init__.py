"""Operators that turn a raw text corpus into training data for language models.

Operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. Unless documented
otherwise, they preserve all input rows and columns, and output columns overwrite input columns of the same name.
A *word* is a token delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""
