"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame and a job over a table folder.
Nothing else in the library imports this subpackage.
"""
