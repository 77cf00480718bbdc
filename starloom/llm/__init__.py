"""Operators that prepare text corpora for training language models.

Each takes and returns DataFrames. ``queries`` applies them to the tables in a dataset directory.
Nothing else in the library depends on this package.
"""
