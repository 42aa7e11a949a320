"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and a thin job over a
data folder; ``wordhash`` has the shared, vectorised word hashing.
"""
