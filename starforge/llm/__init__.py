"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the query that applies it to a folder of
Parquet tables. Nothing else in the library depends on this subpackage.
"""
