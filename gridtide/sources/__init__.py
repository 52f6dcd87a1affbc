"""Readers for the tables landed by a collector and parsers for the documents they contain."""
