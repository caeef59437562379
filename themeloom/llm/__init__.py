"""Operators that turn a raw text corpus into training data for language models.

All operators follow three rules. IDs may be null or duplicated, and each row is evaluated on its own content.
Output columns overwrite input columns of the same name. All other columns pass through unchanged, regardless of name.
"""
