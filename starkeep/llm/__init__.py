"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the tables of a source folder.
"""
