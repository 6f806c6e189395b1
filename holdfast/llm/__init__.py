"""Operators that turn web pages and raw documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise:

- null text is treated as an empty string, and text is never truncated;
- reports have one row per input row, including duplicate rows and null or duplicate ids;
- reports ignore extra columns and filters pass them through, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
