"""Text corpus preprocessing for language model training.

Operators select ``doc_id`` (an integer) and ``text`` by name and ignore all other columns, regardless of their names.
Null text is treated as an empty string, and empty input produces an empty result. Each operator's docstring describes
how it handles null ids, duplicate rows and ties.
"""
