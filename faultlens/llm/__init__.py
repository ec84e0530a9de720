"""Operators that turn a raw text corpus into training data: scoring, filtering, matching and mixing.

Each module holds one operator with its own general interface; ``jobs`` applies them to the tables
of a data folder.
"""
