"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
``queries`` applies them to the tables of a data folder.
"""
