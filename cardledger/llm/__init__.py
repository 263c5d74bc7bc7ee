"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and pack.

Nothing else in the library depends on this package. Each operator is a DataFrame transformation;
``queries`` applies them to the tables in a data directory.
"""
