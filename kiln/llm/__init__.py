"""Operators that prepare text corpora for language-model training.

Each module holds one operator on plain DataFrames, and beside it the job
that applies the operator to the corpus tables of a folder.  Nothing else in
the library imports this subpackage.
"""
