"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with `doc_id` and `text`; vector operators take one with `vec_id`
and `embedding`. No other columns are read, so additional columns may have any name.
"""
