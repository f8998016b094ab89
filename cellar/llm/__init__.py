"""Operators that turn raw documents into training data.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to
the named tables of a data folder. Nothing outside this package imports it.
"""
