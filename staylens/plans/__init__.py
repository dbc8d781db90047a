"""Whole jobs over raw inputs at a location, and the stored warehouse."""
