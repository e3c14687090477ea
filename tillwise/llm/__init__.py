"""Operators that turn a text corpus into training data for language models.

Each operator is a DataFrame transformation; ``queries`` applies them to a data directory. They
read the columns ``doc_id`` and ``text`` (or ``vec_id``, ``embedding`` and ``label``). Operators
that pass input columns through overwrite any that share a name with an output column and preserve
all others, regardless of name. Empty input produces an empty DataFrame with the usual output
columns.
"""
