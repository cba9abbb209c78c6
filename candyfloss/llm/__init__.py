"""Operators that turn a document collection into language-model training data.

The collection is a table ``documents`` (doc_id, text, lang, source, n_chars).
Each module holds one operator as DataFrame functions; ``queries`` applies them
to the tables of a storage location.
"""
