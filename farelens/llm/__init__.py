"""Operators that turn a corpus of documents into training data.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing outside this package imports it.
"""
