"""Operators that prepare text, page, vector and chat tables for language-model training.

Each module holds one operator and the thin query that applies it to a
folder of tables.  Nothing else in the library imports this subpackage.
"""
