"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors); see its
docstring for the method, its parameters and what it does with nulls, empty and
very long texts, ties and repeated rows.  :mod:`meterlake.llm.queries` applies
the operators to the tables of a folder.
"""
