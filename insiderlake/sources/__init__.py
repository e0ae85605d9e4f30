"""Readers for landed tables and parsers for landed payload text."""
