"""Preparation of text corpora for language models: cleaning, deduplication, tokenization.

Every operator takes and returns DataFrames and works on whole texts and whole tables.
Each module also holds the report that applies its operator to one table of a folder of
Parquet tables.
"""
