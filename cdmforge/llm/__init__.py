"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; :mod:`.queries` applies them to
the tables of a folder. Nothing outside this package imports it.
"""
