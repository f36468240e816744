"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise, null text is treated as empty, each row is processed independently even if its
id is null or duplicated, and empty input produces empty output. Extra columns pass through
unchanged, unless they share a name with an output column, in which case they are overwritten.

Nothing else in the library depends on this subpackage.
"""
