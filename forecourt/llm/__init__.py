"""Operators that prepare text corpora for training language models.

They use the warehouse's shared utilities, and nothing else in the library depends on them.
"""
