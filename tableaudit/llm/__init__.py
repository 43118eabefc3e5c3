"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns one; see each module's docstring
for its columns and for how it treats nulls, empty texts, ties and repeats.
"""
