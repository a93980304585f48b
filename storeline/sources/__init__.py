"""Readers for the raw feeds and writers for published tables."""
