"""Operators that turn a crawled corpus into training data for language models.

Input DataFrames need a `text` STRING column. Operators that compare documents also need an integer `doc_id`.
Nothing else in the library depends on this subpackage.
"""
