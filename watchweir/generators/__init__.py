"""Deterministic synthetic tables of any size, generated from a range of row numbers without a shuffle."""
