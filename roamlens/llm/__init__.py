"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` has one entry point per operator over a folder of tables.
"""
