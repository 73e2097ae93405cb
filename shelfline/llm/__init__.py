"""Operators that prepare text for language-model training.

Each module holds one operator as functions over DataFrames; ``queries`` applies them to the
stored tables.  Nothing else in the library imports this package.
"""
