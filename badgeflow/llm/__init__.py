"""Operators for preparing text corpora: scoring, counting, matching and mixing documents.

Each module holds one operator that works on any DataFrame with the columns it
names; ``jobs`` applies them to the tables of a folder.
"""
