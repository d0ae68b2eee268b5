"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each operator takes a DataFrame, reads only its documented input columns and returns its own output columns, so extra
input columns never cause name collisions. An empty input produces an empty result with the usual output schema.
"""
