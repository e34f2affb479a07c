"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface (columns or
DataFrames in, DataFrames out) and, at its end, the job that applies it to
the stored tables.
"""
