"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a corpus folder (documents, embeddings, benchmark, labels,
conversations). Nothing else in the library imports this subpackage.
"""
