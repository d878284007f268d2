"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator with its own general interface; `jobs` holds
one function of (spark, folder) per operator, which applies it to a whole
table with production parameters.
"""
