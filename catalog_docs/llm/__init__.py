"""Operators that prepare web text as training data for language models.

Each module holds one operator with its own interface, and the query that
applies it to a whole table.  Nothing else in the library imports this package.
"""
