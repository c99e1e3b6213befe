"""Operators for post parsing, mention graph analysis and full-text search."""
