"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator over a DataFrame of documents (by default the
columns ``doc_id`` and ``text``); ``jobs`` applies them to the tables of a data
folder. Nothing outside this subpackage imports it.
"""
