"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to the tables of an extract.

Operators that add columns preserve all input rows and columns, including duplicate rows. An input column is
overwritten if it has the same name as an output column.
"""
