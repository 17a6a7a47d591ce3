"""Operators: each takes and returns DataFrames and chains with ``df.transform``."""
