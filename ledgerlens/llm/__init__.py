"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface, and a thin query of
``(session, table folder)`` that applies it to a whole table.  Nothing else in
the library imports this package.
"""
