"""Operators that turn a raw corpus into training data for language models.

A *corpus* is a DataFrame with `doc_id` (bigint) and `text` columns; *vectors* have `vec_id`
(bigint) and `embedding` columns. Other columns are ignored or passed through unchanged, regardless
of their names. Invalid UTF-8 bytes in the text are decoded as U+FFFD, the replacement character.
"""
