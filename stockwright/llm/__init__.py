"""Preparation of text corpora for language-model training: deduplication,
language identification, mixing, packing and chat formatting.

Every operator takes and returns DataFrames. ``queries`` applies them to the
tables of a warehouse folder.
"""
