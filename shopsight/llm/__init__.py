"""Operators that prepare text and vectors for training language models.

Each module holds one operator and the query that runs it over stored tables.
Nothing else in the library imports this subpackage.
"""
