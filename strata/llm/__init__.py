"""Operators for preparing training text: filtering, deduplication, mixing, chat formatting and tokenising.

Each module holds one operator with its own interface; ``queries`` applies them to
a folder of Parquet tables. Nothing else in the library imports this package.
"""
