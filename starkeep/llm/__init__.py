"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
its docstring says otherwise, it handles edge cases as follows:

- A null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- There is one output row per input row, including for duplicate rows, duplicate ids and null ids.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored whatever their names, and filters return them unchanged.

The rest of the library does not depend on this package.
"""
