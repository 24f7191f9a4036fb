"""Operators that turn a raw text corpus into language-model training data.

Reading and writing web archives, quality rules, exact and near deduplication, quality
and language-model scoring, source mixing, tokenization, chat formatting and sharding.
Nothing else in `stratus` imports this subpackage.
"""
