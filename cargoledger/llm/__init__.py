"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames with its own parameters, and a
`run_*` function that applies it to the tables of a folder.
"""
