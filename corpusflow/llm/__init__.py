"""Preparing training text for language models: cleaning, deduplicating, mixing and packing documents.

Every operator takes and returns DataFrames; ``jobs`` holds the named jobs over
a folder of tables.
"""
