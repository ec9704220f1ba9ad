"""Text preprocessing for language model training: scoring, filtering, deduplicating and mixing documents.

Operators take a DataFrame of documents with a ``text`` column and, where they compare documents, an integer
``doc_id``. Other columns pass through unchanged regardless of their names, except that an output column overwrites
an input column with the same name.
"""
