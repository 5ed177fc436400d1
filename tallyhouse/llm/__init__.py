"""Preparation of text corpora for language-model training, as Spark jobs.

The rest of the library does not import this package.
"""
