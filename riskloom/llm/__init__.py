"""Preparation of text corpora for language-model training.

Each module holds one operator on documents or web pages; ``jobs`` applies
them to a folder of landed tables. Nothing outside this subpackage imports it.
"""
