"""Preparation of text corpora for language-model training: quality rules, de-duplication,
source mixing, sharding, tokenizing, chat formatting, archiving and vector search.

Nothing else in the library imports this package.
"""
