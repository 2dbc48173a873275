"""Preparing text, embeddings and web captures for model training.

Each module holds one operator with a DataFrame interface; ``queries`` applies
the operators to the tables of a folder.
"""
