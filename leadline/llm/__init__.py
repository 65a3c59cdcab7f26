"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Those that add columns overwrite existing columns of
the same name; the others read only their documented columns. ``queries`` applies them to a
directory of tables. Nothing else in Leadline depends on this package.
"""
