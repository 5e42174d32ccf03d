"""Operators for preparing text and embeddings as model training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.
"""
