"""Structured Streaming jobs over the connection, capture and label-update streams."""
