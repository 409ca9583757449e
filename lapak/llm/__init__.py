"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: language identification,
near-duplicate detection, toxicity scoring, main-text extraction from HTML,
tokenisation, document sketches, repeated lines and passages, quality rules
and source mixing. ``jobs`` applies them to a folder of tables.
"""
