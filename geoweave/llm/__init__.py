"""Operators for preparing text corpora: tokenising, mixing, filtering, scoring and removing repeats."""
