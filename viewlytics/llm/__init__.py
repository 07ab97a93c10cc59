"""Operators that prepare a text corpus for training language models.

In addition to their individually documented behavior, all operators follow these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole. Each task handles a few megabytes of text at a time, or a single
  text that exceeds that size.
- Empty input produces an empty result with the usual schema.
- Added columns overwrite input columns of the same name. All other columns pass through
  unchanged, regardless of their names.
"""
