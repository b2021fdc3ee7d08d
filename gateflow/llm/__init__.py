"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame keyed by the
caller's id column. Nothing outside this package depends on it.
"""
