"""Operators that prepare web text for language-model training.

Each module holds one operator over ordinary DataFrames and one job that applies it to
the ``documents`` or ``pages`` table. Nothing else in the library imports this package.
"""
