"""Batch job definitions."""
