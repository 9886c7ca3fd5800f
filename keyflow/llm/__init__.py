"""Operators for preparing language-model training data.

Each module holds one operator with its own interface on DataFrames. ``jobs`` applies them to the
tables of a folder.
"""
