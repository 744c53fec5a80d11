"""Operators that turn a corpus of documents into clean, tokenised training data.

Each module holds one operator with its own interface; ``jobs`` applies them to a data folder.
"""
