"""Preparation of training text for language models.

Each module holds one operator on a table of documents; ``jobs`` applies them
to the tables of a data folder. Nothing outside this package imports it.
"""
