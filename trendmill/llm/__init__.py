"""Operators that prepare text corpora for training language models.

Each module holds one operator: duplicate removal (whole texts, passages, byte
strings, near copies), source mixing, sequence packing, vector search, main-text
extraction, toxicity and language scoring. They take and return DataFrames; the
job functions at the end of each module apply them to the tables of a folder.
"""
