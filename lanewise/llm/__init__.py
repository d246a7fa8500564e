"""Operators that turn a table of texts into training data for language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, an operator reads
only the columns it specifies, so other columns may have any name; null text is treated as empty; and
each input row produces one output row, even for null ids or duplicate rows.
"""
