"""Operators for building text corpora at scale: cleaning, de-duplication, language
identification, tokenizing, packing and binary output.

Each module holds one operator with a general interface; ``queries`` applies them to
landed tables. Nothing else in the library imports this subpackage.
"""
