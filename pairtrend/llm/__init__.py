"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation with its own general interface; ``jobs`` applies
them to whole stored tables.  Rows without an id are left out of every operation
and null texts count as empty.
"""
