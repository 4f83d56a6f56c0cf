"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface.  Every operator
takes and returns DataFrames, works over whole tables and whole texts, and
ignores columns it was not asked to read.
"""
