"""Incremental versions of the fact table and metrics over a review stream."""
