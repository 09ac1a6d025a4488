"""Operators that turn raw documents and embeddings into training data for language models.

Documents require ``doc_id`` and ``text`` columns, plus ``source`` for mixing and packing. Embeddings require ``vec_id``
and ``embedding``. Extra columns never affect an operator, regardless of name, and empty input produces empty output.
"""
