"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. See its ``README.md`` for a description of each operator.
"""
