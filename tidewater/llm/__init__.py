"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame with one document per row (an id and a text column,
whatever else it holds) and works on whole texts. Queries over stored tables are in
``jobs``; the modules beside it hold the operators.
"""
