"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables: tokenizing, language identification, quality scoring,
duplicate and contamination removal, secret scans, similarity search and web
archives. Nothing else in the library imports this subpackage.
"""
