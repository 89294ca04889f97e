"""Preparing text corpora for model training: duplicates, mixing, packing, filters, token files.

Operators take a DataFrame and the names of the columns they read, so other
columns may have any name.  ``queries`` applies them to the tables of a folder.
"""
