"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual output schema;
- reports ignore all other columns, and filters pass them through unchanged regardless of their names.
"""
