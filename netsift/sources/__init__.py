"""Readers and parsers for the connection tables, capture text and metadata."""
