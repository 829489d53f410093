"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as replacement characters.
- Texts are always processed in full. An empty input produces an empty result with the usual schema.
- Functions named ``with_...`` preserve all input rows, including duplicates, and all input columns. An input
  column with the same name as an output column is overwritten.
"""
