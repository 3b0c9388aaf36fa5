"""Data sources: inline literals, tables and message feeds."""
