"""Preparation of text corpora for language-model training: scoring, scanning,
deduplication, decontamination and tokenisation of document tables.

Nothing else in the library imports this package.
"""
