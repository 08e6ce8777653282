"""Operators that clean, de-duplicate and encode text corpora."""
