"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame;
``jobs`` applies them to a folder of tables. Nothing else in the library
depends on this package.
"""
