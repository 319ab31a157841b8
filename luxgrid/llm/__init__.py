"""Preparing training text: deduplication, mixing, packing, token counts, classifiers, licences, archives and vector search.

Every operator takes and returns DataFrames; ``jobs`` applies them to the
tables of a folder.  Nothing else in the library imports this package.
"""
