"""Operators that prepare text corpora for language-model training.

Each module holds one operator and its own public functions; ``queries`` applies
them to whole tables. Nothing else in the package imports this subpackage.
"""
