"""Operators that prepare text and vector corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` holds the named jobs over a folder of tables.
"""
