"""Parsers from raw delivered lines to typed tables, and table sinks."""
