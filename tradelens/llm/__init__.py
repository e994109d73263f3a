"""Preparation of text corpora for language-model training.

Nothing outside this package imports it: the trade analytics library works
without it.
"""
