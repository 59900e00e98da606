"""Readers of landed tables, parsers of landed responses and table writers."""
