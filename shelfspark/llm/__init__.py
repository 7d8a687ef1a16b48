"""Operators that turn a raw text corpus into training data for a language model.

Unless documented otherwise, a *word* is a run of characters other than ASCII whitespace, null text has no words,
other columns pass through unchanged, and output columns overwrite input columns of the same name.
"""
